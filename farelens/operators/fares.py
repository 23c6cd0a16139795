"""What passengers pay: how fares spread in a market, and how dear a carrier is overall.

Where the report gives averages, these look at single fares and at whole networks.
Tickets are added up per market, carrier and fare (or carrier alone) before anything is
sorted or joined, so the work after the first shuffle depends on how many fares and
carriers there are, not on how many tickets were sold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions import materialize, ratio
from farelens.operators.prepare import with_complete_keys

CARRIER_MARKET = ("origin", "dest", "carrier")
FARE_PERCENTILES = (10, 25, 50, 75, 90)
# The last step of the fare index solves one equation per carrier.  Carriers have codes of
# two characters; far more of them than this means that the column holds something else.
MAX_INDEXED_CARRIERS = 4_000


def fare_distribution(valid_tickets: DataFrame) -> DataFrame:
    """Passengers and fare percentiles of each carrier in each market.

    A record's fare is shared evenly by its passengers.  A percentile is the lowest fare
    that occurs in the group such that at least that share of its passengers pay it or
    less; nothing is interpolated.  Fares of 0 count.  Records without passengers, fare,
    origin or destination are left out.

    Equal fares are merged before the running count, so the busiest market sorts its
    distinct fares in one task, not its records.
    """
    fares = (
        valid_tickets.where("origin IS NOT NULL AND dest IS NOT NULL AND market_fare IS NOT NULL AND passengers <> 0")
        .groupBy(*CARRIER_MARKET, ratio(F.col("market_fare"), F.col("passengers")).alias("fare"))
        .agg(F.sum("passengers").alias("n"))
    )
    group = Window.partitionBy(*CARRIER_MARKET)
    counted = fares.withColumns({
        "total": F.sum("n").over(group),
        "up_to": F.sum("n").over(group.orderBy("fare").rowsBetween(Window.unboundedPreceding, 0)),
    })
    return counted.groupBy(*CARRIER_MARKET).agg(
        F.sum("n").alias("passengers"),
        *[F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, F.col("fare"))).alias(f"fare_p{p}") for p in FARE_PERCENTILES],
    )


def carrier_fare_index(population: DataFrame) -> DataFrame:
    """How dear each carrier is against its rivals in the same markets, as one figure.

    The logarithm of a carrier's average total fare in a market is taken as an effect of
    the market plus an effect of the carrier, fitted by least squares weighted with daily
    passengers.  ``fare_index`` is the exponential of the carrier effect: 1.1 is 10%
    dearer.  Carriers that share a market, also through others, form a
    ``carrier_group``, named after its first code, in which the weighted mean effect is 0.
    A carrier with no rival anywhere has 1.  Markets where a carrier has no passengers or
    no fare are left out.

    Subtracting each market's weighted mean removes the market effects and leaves one
    equation per carrier, whose coefficients are sums over the markets two carriers share.
    Spark adds them up; only those sums, one row for two carriers, reach the driver.
    """
    cells = (
        population.groupBy(*CARRIER_MARKET)
        .agg(F.sum("pax_day").alias("w"), F.sum("total_revenue_day").alias("revenue"))
        .where("carrier IS NOT NULL AND w > 0 AND revenue > 0")
        .withColumn("y", F.log(F.col("revenue") / F.col("w")))
    )
    market = Window.partitionBy("origin", "dest")
    cells = cells.withColumn("market_w", F.sum("w").over(market))
    cells = materialize(cells.withColumn("above", F.col("y") - F.sum(F.col("w") * F.col("y")).over(market) / F.col("market_w")))
    carriers = cells.groupBy("carrier").agg(
        F.count("*").alias("markets"), F.sum("w").alias("pax_day"), F.sum(F.col("w") * F.col("above")).alias("above"),
    )
    rows = sorted(carriers.limit(MAX_INDEXED_CARRIERS + 1).collect(), key=lambda r: r["carrier"].encode())
    if len(rows) > MAX_INDEXED_CARRIERS:
        raise ValueError(f"more than {MAX_INDEXED_CARRIERS} carrier codes: a fare index needs a column of carriers")
    rival = cells.select("origin", "dest", F.col("carrier").alias("rival"), F.col("w").alias("rival_w"))
    shared = cells.join(rival, ["origin", "dest"]).groupBy("carrier", "rival").agg(
        F.sum(F.col("w") * F.col("rival_w") / F.col("market_w")).alias("shared"))
    place = {r["carrier"]: k for k, r in enumerate(rows)}
    overlap = np.zeros((len(rows), len(rows)))
    for r in shared.toLocalIterator():
        overlap[place[r["carrier"]], place[r["rival"]]] = r["shared"]
    group, effect = _carrier_effects(
        np.array([r["pax_day"] for r in rows]), np.array([r["above"] for r in rows]), overlap)
    return population.sparkSession.createDataFrame(
        [(r["carrier"], rows[g]["carrier"], r["markets"], r["pax_day"], float(np.exp(e))) for r, g, e in zip(rows, group, effect)],
        "carrier string, carrier_group string, markets bigint, pax_day double, fare_index double",
    )


def _carrier_effects(weight: np.ndarray, above: np.ndarray, overlap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First member of each carrier's linked group, and its effect, by the normal equations.

    The equations of a group fix its effects up to a constant.  Adding the weights' outer
    product picks the solution whose weighted mean is 0.
    """
    n = len(weight)
    group = np.arange(n)
    while n:
        least = np.where(overlap > 0, group, n).min(axis=1)
        if (least >= group).all():
            break
        group = np.minimum(group, least)
    effect = np.zeros(n)
    for first in np.unique(group):
        at = np.flatnonzero(group == first)
        if len(at) > 1:
            w = weight[at]
            equations = np.diag(w) - overlap[np.ix_(at, at)] + np.outer(w, w) / w.sum()
            effect[at] = np.linalg.solve(equations, above[at])
    return group, effect


def carrier_price_trend(valid_tickets: DataFrame) -> DataFrame:
    """Each carrier's average fare per quarter, and why it moved since the quarter before.

    ``price_change`` compares fares in the markets flown in both quarters, as the geometric
    mean of the changes at the earlier and at the later traffic (Fisher's index).
    ``mix_change`` is the rest of the change, from flying other markets or other volumes.
    ``price_index`` chains the price changes from 100, where it starts anew after a quarter
    without a comparable one before it.
    """
    period = F.col("year") * 4 + F.col("quarter")
    markets = (
        with_complete_keys(valid_tickets).groupBy("year", "quarter", *CARRIER_MARKET)
        .agg(F.sum(F.coalesce("passengers", F.lit(0))).alias("q"), F.coalesce(F.sum("market_fare"), F.lit(0)).cast("double").alias("paid"))
        .where("q <> 0").withColumns({"period": period, "fare": F.col("paid") / F.col("q")})
    )
    before = markets.select((F.col("period") + 1).alias("period"), *CARRIER_MARKET, F.col("q").alias("q0"), F.col("fare").alias("fare0"))
    both = markets.join(before, ["period", *CARRIER_MARKET], "left")
    carriers = both.groupBy("year", "quarter", "carrier", "period").agg(
        ratio(F.sum("paid"), F.sum("q")).alias("fare_pax"), F.count("q0").alias("common_markets"),
        F.sum(F.col("q0") * F.col("fare")).alias("old_now"), F.sum(F.col("q0") * F.col("fare0")).alias("old_then"),
        F.sum(F.when(F.col("q0").isNotNull(), F.col("paid"))).alias("new_now"), F.sum(F.col("q") * F.col("fare0")).alias("new_then"),
    )
    change = F.sqrt(ratio(F.col("old_now"), F.col("old_then")) * ratio(F.col("new_now"), F.col("new_then")))
    history = Window.partitionBy("carrier").orderBy("period")
    rows = carriers.withColumn("price_change", F.when(change > 0, change)).withColumns({
        "start": F.count_if(F.col("price_change").isNull()).over(history), "fare_before": F.lag("fare_pax").over(history)})
    chain = Window.partitionBy("carrier", "start").orderBy("period")
    return rows.select(
        "year", "quarter", "carrier", "fare_pax", "common_markets", "price_change",
        ratio(ratio(F.col("fare_pax"), F.col("fare_before")), F.col("price_change")).alias("mix_change"),
        (F.exp(F.sum(F.log(F.coalesce("price_change", F.lit(1.0)))).over(chain)) * 100).alias("price_index"),
    )


# Reference SQL (DuckDB) over the stored tables.
FARE_DISTRIBUTION_SQL = """
WITH fares AS (
    SELECT origin, dest, ticket_carrier AS carrier, market_fare / passengers AS fare, passengers
    FROM market_tickets
    WHERE (ticket_carrier IS NULL OR ticket_carrier NOT IN ('--', '99'))
      AND origin IS NOT NULL AND dest IS NOT NULL AND market_fare IS NOT NULL AND passengers <> 0
),
people AS (
    SELECT origin, dest, carrier, fare, unnest(range(CAST(passengers AS BIGINT))) AS seat FROM fares
)
SELECT origin, dest, carrier, count(*) AS passengers,
       quantile_disc(fare, 0.10) AS fare_p10, quantile_disc(fare, 0.25) AS fare_p25, quantile_disc(fare, 0.50) AS fare_p50,
       quantile_disc(fare, 0.75) AS fare_p75, quantile_disc(fare, 0.90) AS fare_p90
FROM people GROUP BY origin, dest, carrier"""

CARRIER_PRICE_TREND_SQL = """
WITH m AS (
    SELECT year, quarter, year * 4 + quarter AS t, ticket_carrier AS carrier, origin, dest,
           sum(coalesce(passengers, 0)) AS q, sum(coalesce(market_fare, 0)) / nullif(sum(coalesce(passengers, 0)), 0) AS f
    FROM market_tickets
    WHERE ticket_carrier NOT IN ('--', '99') AND origin IS NOT NULL AND dest IS NOT NULL AND nonstop_miles IS NOT NULL
    GROUP BY ALL HAVING sum(coalesce(passengers, 0)) <> 0
),
own AS (SELECT year, quarter, t, carrier, sum(q * f) / sum(q) AS fare_pax FROM m GROUP BY ALL),
common AS (
    SELECT a.t, a.carrier, count(*) AS n,
           sqrt(nullif(sum(b.q * a.f), 0) / nullif(sum(b.q * b.f), 0) * nullif(sum(a.q * a.f), 0) / nullif(sum(a.q * b.f), 0)) AS change
    FROM m a JOIN m b ON a.t = b.t + 1 AND a.carrier = b.carrier AND a.origin = b.origin AND a.dest = b.dest
    GROUP BY a.t, a.carrier
),
changes AS (
    SELECT o.*, coalesce(c.n, 0) AS common_markets, c.change AS price_change, o.fare_pax / nullif(p.fare_pax, 0) / c.change AS mix_change,
           count(*) FILTER (WHERE c.change IS NULL) OVER (PARTITION BY o.carrier ORDER BY o.t) AS start
    FROM own o LEFT JOIN common c ON o.t = c.t AND o.carrier = c.carrier LEFT JOIN own p ON o.t = p.t + 1 AND o.carrier = p.carrier
)
SELECT year, quarter, carrier, fare_pax, common_markets, price_change, mix_change,
       100 * product(coalesce(price_change, 1)) OVER (PARTITION BY carrier, start ORDER BY t) AS price_index
FROM changes"""

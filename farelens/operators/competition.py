"""Market structure: how concentrated each market is and how much of it ULCCs carry.

Both measures are grouped aggregates over the population (one row per
carrier-market-distance), first to carrier level, then to market level; each level
combines map-side before its shuffle, so a hub market reaches the second level as one
row per carrier.

Shares are of daily passengers.  A market whose daily passengers sum to zero has
NULL shares, index and leader share.

Market entry and exit compare the carriers of each market between consecutive
quarters of the ticket data, each quarter consolidated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions import broadcast_if_small, quarter_days_col, ratio
from farelens.operators.markets import PAIR
from farelens.operators.prepare import BASE_CTES, valid_carriers, with_complete_keys
from farelens.settings import DEFAULT_SETTINGS, Settings

MARKET = (*PAIR, "origin", "dest")


def _concentration(population: DataFrame, group: tuple[str, ...], out_keys: tuple[str, ...], volume: str) -> DataFrame:
    carriers = population.groupBy(*group, "carrier").agg(
        F.sum("pax_day").alias("__p"), F.sum("passengers").alias("__n")
    )
    # Rank by the integer sampled passengers: the same order as daily passengers (one
    # divisor for all rows), but exact, so equal traffic is a real tie.
    rank = F.struct((-F.col("__n")).alias("n"), F.col("carrier").isNull().alias("m"), F.col("carrier").alias("c"))
    agg = carriers.groupBy(*group).agg(
        F.count("*").alias("carriers"),
        F.sum("__p").alias(volume),
        F.sum(F.col("__p") * F.col("__p")).alias("__pp"),
        F.min_by(F.struct(F.col("carrier"), F.col("__p")), rank).alias("__lead"),
    )
    total_sq = F.col(volume) * F.col(volume)
    return agg.select(
        *out_keys,
        F.col("carriers").cast("bigint").alias("carriers"),
        volume,
        ratio(F.col("__pp"), total_sq).alias("hhi"),
        ratio(total_sq, F.col("__pp")).alias("effective_competitors"),
        F.col("__lead.carrier").alias("leader"),
        ratio(F.col("__lead.__p"), F.col(volume)).alias("leader_share"),
    )


def market_concentration(population: DataFrame) -> DataFrame:
    """One row per directional market: carriers, daily passengers, the Herfindahl-Hirschman
    index of carrier shares (0-1), the effective number of competitors (its inverse),
    and the leading carrier with its share.

    A carrier's rows at different nonstop distances count as one carrier.  The leader
    is the carrier with most passengers; a tie goes to the carrier code first in
    alphabetical order, a missing code last.
    """
    return _concentration(population, MARKET, ("origin", "dest"), "market_pax_day")


def metro_concentration(population: DataFrame) -> DataFrame:
    """The same measures per directional metro pair, where a carrier's traffic at every
    airport of the two metros counts together, since airports of one city compete."""
    return _concentration(population, PAIR, PAIR, "metro_pax_day")


def merger_overlap(consolidated: DataFrame, days: int, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """For every two carriers that share a market: how much a merger would concentrate it.

    ``consolidated`` has passengers per carrier-market row (see
    :func:`~farelens.operators.prepare.consolidate_tickets`).  A merger raises a market's
    Herfindahl-Hirschman index by twice the product of the two shares.
    ``max_hhi_rise`` is the largest rise over the common markets and ``mean_hhi_rise``
    their mean weighted by all daily passengers there.

    Carriers are paired inside a market, after its tickets are added up, so a hub market
    gives as many pairs as it has pairs of carriers.
    """
    carriers = consolidated.groupBy("origin", "dest", "carrier").agg(F.sum("passengers").alias("n")).where("carrier IS NOT NULL AND n > 0")
    market = Window.partitionBy("origin", "dest")
    carriers = carriers.withColumn("market_n", F.sum("n").over(market))
    rivals = carriers.select("origin", "dest", F.col("carrier").alias("carrier_b"), F.col("n").alias("n_b"))
    pairs = carriers.withColumnRenamed("carrier", "carrier_a").join(rivals, ["origin", "dest"]).where("carrier_a < carrier_b")
    total = F.col("market_n").cast("double")
    rise = F.lit(2.0) * F.col("n") * F.col("n_b") / (total * total)
    scale = F.lit(settings.sample_scale)
    return pairs.groupBy("carrier_a", "carrier_b").agg(
        F.count("*").alias("overlap_markets"),
        ratio(F.sum(F.col("n") + F.col("n_b")) * scale, F.lit(days)).alias("overlap_pax_day"),
        F.max(rise).alias("max_hhi_rise"),
        ratio(F.sum(rise * total), F.sum(total)).alias("mean_hhi_rise"),
    )


def ulcc_market_presence(population: DataFrame) -> DataFrame:
    """One row per directional market: the ULCCs' daily passengers and share, how many
    ULCCs fly it, and the average total fare (with ancillary fees) of ULCC and of other
    carriers' passengers.

    A fare is NULL where that side carries no passengers, so a market flown only by
    ULCCs has no fare for the other carriers.
    """
    ulcc = F.col("is_ulcc")
    agg = population.groupBy(*MARKET).agg(
        F.sum("pax_day").alias("market_pax_day"),
        F.count_distinct(F.when(ulcc, F.col("carrier"))).alias("ulcc_carriers"),
        F.coalesce(F.sum(F.when(ulcc, F.col("pax_day"))), F.lit(0.0)).alias("ulcc_pax_day"),
        F.sum(F.when(ulcc, F.col("total_revenue_day"))).alias("__ut"),
        F.sum(F.when(~ulcc, F.col("pax_day"))).alias("__op"),
        F.sum(F.when(~ulcc, F.col("total_revenue_day"))).alias("__ot"),
    )
    return agg.select(
        "origin",
        "dest",
        "market_pax_day",
        F.col("ulcc_carriers").cast("bigint").alias("ulcc_carriers"),
        "ulcc_pax_day",
        ratio(F.col("ulcc_pax_day"), F.col("market_pax_day")).alias("ulcc_share"),
        ratio(F.col("__ut"), F.col("ulcc_pax_day")).alias("ulcc_total_fare_pax"),
        ratio(F.col("__ot"), F.col("__op")).alias("other_total_fare_pax"),
    )


# A quarter table has one row per quarter in the data: four a year.
QUARTER_BROADCAST_MAX_ROWS = 10_000
_CARRIER_MARKET = ("origin", "dest", "carrier")


def quarterly_market_entry(tickets: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each carrier's presence in each market, quarter against the previous quarter in the data.

    One row per (quarter, origin, dest, carrier) present in that quarter or in the
    previous one: ``change`` is ``entered`` (only now), ``exited`` (only before) or
    ``stayed``, with daily passengers before and after (0 where absent), each quarter's
    sampled totals scaled by its own calendar days.  The first quarter has nothing to
    compare with and gives no rows.  A missing carrier code is matched as a code of its
    own.
    """
    valid = with_complete_keys(valid_carriers(tickets, settings))
    days = quarter_days_col(F.col("year"), F.col("quarter"))
    presence = valid.groupBy("year", "quarter", *_CARRIER_MARKET).agg(
        (F.sum(F.coalesce(F.col("passengers"), F.lit(0))).cast("double") * F.lit(float(settings.sample_scale)))
        .alias("__n")
    ).withColumn("pax_day", F.col("__n") / days).drop("__n")
    # The quarters in the data (four a year) in calendar order, as one small sorted
    # array: each quarter's predecessor is the element before it.
    ordered = valid.select("year", "quarter").distinct().agg(
        F.sort_array(F.collect_list(F.struct("year", "quarter"))).alias("qs")
    )
    indexed = ordered.select(F.posexplode("qs").alias("i", "q"), "qs").where(F.col("i") > 0)
    prev = F.try_element_at(F.col("qs"), F.col("i"))
    steps = broadcast_if_small(
        indexed.select(
            F.col("q.year").alias("year"),
            F.col("q.quarter").alias("quarter"),
            prev["year"].alias("prev_year"),
            prev["quarter"].alias("prev_quarter"),
        ),
        QUARTER_BROADCAST_MAX_ROWS,
    )
    after = presence.join(steps, on=["year", "quarter"], how="inner").select(
        "year", "quarter", "prev_year", "prev_quarter", *_CARRIER_MARKET, F.col("pax_day").alias("pax_day_after")
    )
    before = presence.join(
        steps.select(
            F.col("prev_year").alias("year"),
            F.col("prev_quarter").alias("quarter"),
            F.col("year").alias("next_year"),
            F.col("quarter").alias("next_quarter"),
        ),
        on=["year", "quarter"],
        how="inner",
    ).select(
        F.col("next_year").alias("__y"),
        F.col("next_quarter").alias("__qt"),
        *[F.col(c).alias(f"__{c}") for c in _CARRIER_MARKET],
        F.col("pax_day").alias("pax_day_before"),
    )
    cond = [after["year"] == before["__y"], after["quarter"] == before["__qt"]] + [
        after[c].eqNullSafe(before[f"__{c}"]) for c in _CARRIER_MARKET
    ]
    joined = after.join(before, on=cond, how="full_outer")
    present_after = F.col("pax_day_after").isNotNull()
    present_before = F.col("pax_day_before").isNotNull()
    return joined.select(
        F.coalesce(F.col("year"), F.col("__y")).alias("year"),
        F.coalesce(F.col("quarter"), F.col("__qt")).alias("quarter"),
        *[F.when(present_after, F.col(c)).otherwise(F.col(f"__{c}")).alias(c) for c in _CARRIER_MARKET],
        F.when(present_after & present_before, F.lit("stayed"))
        .when(present_after, F.lit("entered"))
        .otherwise(F.lit("exited"))
        .alias("change"),
        F.coalesce(F.col("pax_day_before"), F.lit(0.0)).alias("pax_day_before"),
        F.coalesce(F.col("pax_day_after"), F.lit(0.0)).alias("pax_day_after"),
    )


# Reference SQL (DuckDB) over the stored tables, on the full population.
_POP = BASE_CTES + """,
pop AS (SELECT * FROM base),"""

MARKET_CONCENTRATION_SQL = _POP + """
cs AS (
    SELECT origin, dest, carrier, sum(pax_day) AS p, sum(passengers) AS n
    FROM pop GROUP BY origin, dest, carrier
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY origin, dest ORDER BY n DESC, carrier ASC NULLS LAST) AS rn
    FROM cs
),
agg AS (
    SELECT origin, dest, count(*) AS carriers, sum(p) AS market_pax_day, sum(p * p) AS pp
    FROM cs GROUP BY origin, dest
)
SELECT a.origin, a.dest, CAST(a.carriers AS BIGINT) AS carriers, a.market_pax_day,
       a.pp / nullif(a.market_pax_day * a.market_pax_day, 0) AS hhi,
       (a.market_pax_day * a.market_pax_day) / nullif(a.pp, 0) AS effective_competitors,
       r.carrier AS leader,
       r.p / nullif(a.market_pax_day, 0) AS leader_share
FROM agg a JOIN ranked r ON a.origin = r.origin AND a.dest = r.dest AND r.rn = 1"""

METRO_CONCENTRATION_SQL = _POP + """
cs AS (
    SELECT origin_metro, dest_metro, carrier, sum(pax_day) AS p, sum(passengers) AS n
    FROM pop GROUP BY origin_metro, dest_metro, carrier
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY origin_metro, dest_metro ORDER BY n DESC, carrier ASC NULLS LAST) AS rn
    FROM cs
),
agg AS (
    SELECT origin_metro, dest_metro, count(*) AS carriers, sum(p) AS metro_pax_day, sum(p * p) AS pp
    FROM cs GROUP BY origin_metro, dest_metro
)
SELECT a.origin_metro, a.dest_metro, CAST(a.carriers AS BIGINT) AS carriers, a.metro_pax_day,
       a.pp / nullif(a.metro_pax_day * a.metro_pax_day, 0) AS hhi,
       (a.metro_pax_day * a.metro_pax_day) / nullif(a.pp, 0) AS effective_competitors,
       r.carrier AS leader,
       r.p / nullif(a.metro_pax_day, 0) AS leader_share
FROM agg a JOIN ranked r
  ON a.origin_metro = r.origin_metro AND a.dest_metro = r.dest_metro AND r.rn = 1"""

QUARTERLY_MARKET_ENTRY_SQL = """
WITH valid AS (
    SELECT * FROM market_tickets
    WHERE (ticket_carrier IS NULL OR ticket_carrier NOT IN ('--', '99'))
      AND origin IS NOT NULL AND dest IS NOT NULL AND nonstop_miles IS NOT NULL
),
presence AS (
    SELECT year, quarter, origin, dest, ticket_carrier AS carrier,
           CAST(sum(coalesce(CAST(passengers AS BIGINT), 0)) AS DOUBLE) * 10
             / date_diff('day', make_date(year, quarter * 3 - 2, 1),
                         CAST(make_date(year, quarter * 3 - 2, 1) + INTERVAL 3 MONTH AS DATE)) AS pax_day
    FROM valid GROUP BY year, quarter, origin, dest, ticket_carrier
),
quarters AS (SELECT DISTINCT year, quarter FROM valid),
steps AS (
    SELECT year, quarter,
           lag(year) OVER (ORDER BY year, quarter) AS prev_year,
           lag(quarter) OVER (ORDER BY year, quarter) AS prev_quarter
    FROM quarters
),
after AS (
    SELECT s.year, s.quarter, p.origin, p.dest, p.carrier, p.pax_day
    FROM presence p JOIN steps s ON p.year = s.year AND p.quarter = s.quarter
    WHERE s.prev_year IS NOT NULL
),
before AS (
    SELECT s.year, s.quarter, p.origin, p.dest, p.carrier, p.pax_day
    FROM presence p JOIN steps s ON p.year = s.prev_year AND p.quarter = s.prev_quarter
)
SELECT coalesce(a.year, b.year) AS year, coalesce(a.quarter, b.quarter) AS quarter,
       CASE WHEN a.pax_day IS NOT NULL THEN a.origin ELSE b.origin END AS origin,
       CASE WHEN a.pax_day IS NOT NULL THEN a.dest ELSE b.dest END AS dest,
       CASE WHEN a.pax_day IS NOT NULL THEN a.carrier ELSE b.carrier END AS carrier,
       CASE WHEN a.pax_day IS NOT NULL AND b.pax_day IS NOT NULL THEN 'stayed'
            WHEN a.pax_day IS NOT NULL THEN 'entered' ELSE 'exited' END AS change,
       coalesce(b.pax_day, 0) AS pax_day_before,
       coalesce(a.pax_day, 0) AS pax_day_after
FROM after a FULL OUTER JOIN before b
  ON a.year = b.year AND a.quarter = b.quarter AND a.origin = b.origin AND a.dest = b.dest
 AND a.carrier IS NOT DISTINCT FROM b.carrier"""

ULCC_MARKET_PRESENCE_SQL = _POP + """
agg AS (
    SELECT origin, dest, sum(pax_day) AS market_pax_day,
           count(DISTINCT CASE WHEN is_ulcc THEN carrier END) AS ulcc_carriers,
           coalesce(sum(CASE WHEN is_ulcc THEN pax_day END), 0) AS ulcc_pax_day,
           sum(CASE WHEN is_ulcc THEN total_revenue_day END) AS ut,
           sum(CASE WHEN NOT is_ulcc THEN pax_day END) AS op,
           sum(CASE WHEN NOT is_ulcc THEN total_revenue_day END) AS ot
    FROM pop GROUP BY origin, dest
)
SELECT origin, dest, market_pax_day, CAST(ulcc_carriers AS BIGINT) AS ulcc_carriers, ulcc_pax_day,
       ulcc_pax_day / nullif(market_pax_day, 0) AS ulcc_share,
       ut / nullif(ulcc_pax_day, 0) AS ulcc_total_fare_pax,
       ot / nullif(op, 0) AS other_total_fare_pax
FROM agg"""

MERGER_OVERLAP_SQL = BASE_CTES + """,
served AS (
    SELECT origin, dest, carrier, sum(pax_day) AS p FROM rates
    GROUP BY origin, dest, carrier HAVING sum(passengers) > 0
),
shares AS (
    SELECT *, sum(p) OVER (PARTITION BY origin, dest) AS market_p FROM served
)
SELECT a.carrier AS carrier_a, b.carrier AS carrier_b, count(*) AS overlap_markets, sum(a.p + b.p) AS overlap_pax_day,
       max(2 * (a.p / a.market_p) * (b.p / b.market_p)) AS max_hhi_rise,
       sum(2 * (a.p / a.market_p) * (b.p / b.market_p) * a.market_p) / sum(a.market_p) AS mean_hhi_rise
FROM shares a JOIN shares b ON a.origin = b.origin AND a.dest = b.dest AND a.carrier < b.carrier
GROUP BY a.carrier, b.carrier"""

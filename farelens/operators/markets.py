"""Market and metro-pair metrics: shares, average fares, yields and premiums.

A market is a directional airport pair; a metro pair is the directional pair of
their metros.  Markets nest inside metro pairs (a metro is a function of its
airport), so every window here is partitioned by the metro pair first: one shuffle
by (origin_metro, dest_metro) serves the market, carrier-in-pair and pair windows.

Every ratio is a ratio of sums, never an average of ratios, and a zero divisor gives
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions import ratio
from farelens.operators.prepare import BASE_CTES, KEY, row_fares

PAIR = ("origin_metro", "dest_metro")


def pax_miles() -> Column:
    return F.col("pax_day") * F.col("nonstop_miles")


def adj_pax_miles() -> Column:
    return F.col("adj_pax_day") * F.col("nonstop_miles")


def additive_sums(prefix: str) -> dict[str, Column]:
    """The additive measures every group metric is a ratio of, as aggregates.

    ``e`` and ``em`` are whole passengers over ``d`` days and their miles, from which
    daily passengers, shares and distances are taken exactly.
    """
    return {
        f"{prefix}e": F.sum("estimated_pax"),
        f"{prefix}d": F.max("analysis_days"),
        f"{prefix}a": F.sum("adj_pax_day"),
        f"{prefix}r": F.sum("revenue_day"),
        f"{prefix}t": F.sum("total_revenue_day"),
        f"{prefix}pm": F.sum(pax_miles()),
        f"{prefix}am": F.sum(adj_pax_miles()),
        f"{prefix}em": F.sum(F.col("estimated_pax") * F.col("nonstop_miles")),
    }


def by_pair(population: DataFrame) -> DataFrame:
    """Hash-partition a population by metro pair, so pair and market windows share it."""
    return population.repartition(*PAIR)


def with_market_metrics(population: DataFrame) -> DataFrame:
    """Add row fares, market aggregates and market shares and premiums (one row per row)."""
    w_market = Window.partitionBy(*PAIR, "origin", "dest")
    df = population.withColumns(row_fares(population)).withColumns(
        {
            "__me": F.sum("estimated_pax").over(w_market),
            "__ma": F.sum("adj_pax_day").over(w_market),
            "__mr": F.sum("revenue_day").over(w_market),
            "__mt": F.sum("total_revenue_day").over(w_market),
        }
    )
    m = F.col("nonstop_miles")
    market_pax_day = ratio(F.col("__me"), F.col("analysis_days"))
    df = df.withColumns(
        {
            "market_pax_day": market_pax_day,
            "market_adj_pax_day": F.col("__ma"),
            "market_fare_pax": ratio(F.col("__mr"), market_pax_day),
            "market_total_fare_pax": ratio(F.col("__mt"), market_pax_day),
            "market_adj_fare_pax": ratio(F.col("__mt"), F.col("__ma")),
        }
    )
    return df.withColumns(
        {
            "market_yield": ratio(F.col("market_fare_pax"), m),
            "market_total_yield": ratio(F.col("market_total_fare_pax"), m),
            "market_adj_total_yield": ratio(F.col("market_adj_fare_pax"), m),
            "market_share": ratio(F.col("estimated_pax"), F.col("__me")),
            "market_fare_premium": ratio(F.col("fare_pax"), F.col("market_fare_pax")),
            "market_total_fare_premium": ratio(F.col("total_fare_pax"), F.col("market_total_fare_pax")),
            "market_total_flight_premium": ratio(F.col("adj_fare_pax"), F.col("market_adj_fare_pax")),
        }
    ).drop("__me", "__ma", "__mr", "__mt")


def _carrier_metro_columns(p: str) -> dict[str, Column]:
    return {
        "carrier_metro_pax_day": ratio(F.col(f"{p}e"), F.col(f"{p}d")),
        "carrier_metro_adj_pax_day": F.col(f"{p}a"),
        "carrier_metro_yield": ratio(F.col(f"{p}r"), F.col(f"{p}pm")),
        "carrier_metro_total_yield": ratio(F.col(f"{p}t"), F.col(f"{p}pm")),
        "carrier_metro_adj_total_yield": ratio(F.col(f"{p}t"), F.col(f"{p}am")),
    }


def _metro_columns(p: str) -> dict[str, Column]:
    pax_day = ratio(F.col(f"{p}e"), F.col(f"{p}d"))
    fare = ratio(F.col(f"{p}r"), pax_day)
    total_fare = ratio(F.col(f"{p}t"), pax_day)
    adj_fare = ratio(F.col(f"{p}t"), F.col(f"{p}a"))
    # Σ(P·m)/ΣP with the daily scaling cancelled: integer passenger sums keep the
    # pair's distance exact, so it falls into the right band at a band edge.
    distance = ratio(F.col(f"{p}em"), F.col(f"{p}e"))
    return {
        "metro_pax_day": pax_day,
        "metro_adj_pax_day": F.col(f"{p}a"),
        "metro_fare_pax": fare,
        "metro_total_fare_pax": total_fare,
        "metro_adj_fare_pax": adj_fare,
        "metro_distance": distance,
        "metro_yield": ratio(fare, distance),
        "metro_total_yield": ratio(total_fare, distance),
        "metro_adj_total_yield": ratio(adj_fare, distance),
    }


def _metro_share_columns(carrier: str, pair: str) -> dict[str, Column]:
    # The three "fare" premiums compare the carrier's metro yields with the pair's.
    return {
        "metro_share": ratio(F.col(f"{carrier}e"), F.col(f"{pair}e")),
        "metro_fare_premium": ratio(F.col("carrier_metro_yield"), F.col("metro_yield")),
        "metro_total_fare_premium": ratio(F.col("carrier_metro_total_yield"), F.col("metro_total_yield")),
        "metro_total_flight_premium": ratio(
            F.col("carrier_metro_adj_total_yield"), F.col("metro_adj_total_yield")
        ),
    }


def with_metro_metrics(population: DataFrame) -> DataFrame:
    """Add carrier-in-metro-pair and metro-pair aggregates, shares and premiums per row."""
    w_pair = Window.partitionBy(*PAIR)
    w_pair_carrier = Window.partitionBy(*PAIR, "carrier")
    sums_c = {k: v.over(w_pair_carrier) for k, v in additive_sums("__c").items()}
    sums_x = {k: v.over(w_pair) for k, v in additive_sums("__x").items()}
    df = population.withColumns({**sums_c, **sums_x})
    df = df.withColumns({**_carrier_metro_columns("__c"), **_metro_columns("__x")})
    df = df.withColumns(_metro_share_columns("__c", "__x"))
    return df.drop(*sums_c, *sums_x)


def carrier_metro_yields(population: DataFrame) -> DataFrame:
    """One row per (origin_metro, dest_metro, carrier): traffic and distance-weighted yields."""
    return _carrier_pairs(population).drop("__ce")


def _carrier_pairs(population: DataFrame) -> DataFrame:
    sums = additive_sums("__c")
    agg = population.groupBy(*PAIR, "carrier").agg(*[v.alias(k) for k, v in sums.items()])
    return agg.select(*PAIR, "carrier", *[c.alias(n) for n, c in _carrier_metro_columns("__c").items()], "__ce")


def metro_fares_yields(population: DataFrame) -> DataFrame:
    """One row per directional metro pair: traffic, fares, distance and yields."""
    return _metro_pairs(population).drop("__xe")


def _metro_pairs(population: DataFrame) -> DataFrame:
    sums = additive_sums("__x")
    agg = population.groupBy(*PAIR).agg(*[v.alias(k) for k, v in sums.items()])
    return agg.select(*PAIR, *[c.alias(n) for n, c in _metro_columns("__x").items()], "__xe")


def metro_share_premiums(population: DataFrame) -> DataFrame:
    """One row per (metro pair, carrier): share of the pair and yield premiums against it."""
    joined = _carrier_pairs(population).join(_metro_pairs(population), on=list(PAIR), how="inner")
    return joined.select(*PAIR, "carrier", *[c.alias(n) for n, c in _metro_share_columns("__c", "__x").items()])


def carrier_fares_yields(population: DataFrame) -> DataFrame:
    return population.select(*KEY, *[c.alias(n) for n, c in row_fares(population).items()])


MARKET_FARES_YIELDS_COLUMNS = (
    "market_pax_day",
    "market_adj_pax_day",
    "market_fare_pax",
    "market_total_fare_pax",
    "market_adj_fare_pax",
    "market_yield",
    "market_total_yield",
    "market_adj_total_yield",
)
MARKET_SHARE_COLUMNS = (
    "market_share",
    "market_fare_premium",
    "market_total_fare_premium",
    "market_total_flight_premium",
)


def market_fares_yields(population: DataFrame) -> DataFrame:
    return with_market_metrics(by_pair(population)).select(*KEY, *MARKET_FARES_YIELDS_COLUMNS)


def market_share_premiums(population: DataFrame) -> DataFrame:
    return with_market_metrics(by_pair(population)).select(*KEY, *MARKET_SHARE_COLUMNS)


def carrier_market_scorecard(population: DataFrame) -> DataFrame:
    """Each carrier's share of its market and its total fare premium, full population."""
    return with_market_metrics(by_pair(population)).select(
        *KEY,
        "pax_day",
        "market_pax_day",
        "market_share",
        "total_fare_pax",
        "market_total_fare_pax",
        "market_total_fare_premium",
    )


def carrier_system_profile(population: DataFrame) -> DataFrame:
    """Each carrier's network-wide daily traffic, revenue, average fares and yield."""
    agg = population.groupBy("carrier").agg(
        F.count_distinct("origin", "dest").alias("markets"),
        F.sum("pax_day").alias("pax_day"),
        F.sum("revenue_day").alias("revenue_day"),
        F.sum("total_revenue_day").alias("total_revenue_day"),
        F.sum(pax_miles()).alias("__pm"),
    )
    return agg.select(
        "carrier",
        F.col("markets").cast("bigint").alias("markets"),
        "pax_day",
        "revenue_day",
        "total_revenue_day",
        ratio(F.col("revenue_day"), F.col("pax_day")).alias("fare_pax"),
        ratio(F.col("total_revenue_day"), F.col("pax_day")).alias("total_fare_pax"),
        ratio(F.col("total_revenue_day"), F.col("__pm")).alias("total_yield"),
    )


# Reference SQL (DuckDB).  ``POP_MARKET_CTES`` expects a CTE named ``pop`` with the
# base-table columns and adds row, market and metro metrics in ``mm``.
POP_MARKET_CTES = """
rowf AS (
    SELECT p.*,
           revenue_day / nullif(pax_day, 0) AS fare_pax,
           total_revenue_day / nullif(pax_day, 0) AS total_fare_pax,
           total_revenue_day / nullif(adj_pax_day, 0) AS adj_fare_pax,
           pax_day * nonstop_miles AS pm,
           adj_pax_day * nonstop_miles AS am
    FROM pop p
),
rowy AS (
    SELECT *,
           fare_pax / nullif(nonstop_miles, 0) AS yield,
           total_fare_pax / nullif(nonstop_miles, 0) AS total_yield,
           adj_fare_pax / nullif(nonstop_miles, 0) AS adj_total_yield
    FROM rowf
),
msum AS (
    SELECT origin, dest, sum(estimated_pax) AS me, sum(estimated_pax) / max(analysis_days) AS mp,
           sum(adj_pax_day) AS ma, sum(revenue_day) AS mr,
           sum(total_revenue_day) AS mt
    FROM pop GROUP BY origin, dest
),
csum AS (
    SELECT origin_metro, dest_metro, carrier, sum(estimated_pax) AS ce,
           sum(estimated_pax) / max(analysis_days) AS cp, sum(adj_pax_day) AS ca,
           sum(revenue_day) AS cr, sum(total_revenue_day) AS ct,
           sum(pax_day * nonstop_miles) AS cpm, sum(adj_pax_day * nonstop_miles) AS cam
    FROM pop GROUP BY origin_metro, dest_metro, carrier
),
xsum AS (
    SELECT origin_metro, dest_metro, sum(estimated_pax) AS xe,
           sum(estimated_pax) / max(analysis_days) AS xp, sum(adj_pax_day) AS xa,
           sum(revenue_day) AS xr, sum(total_revenue_day) AS xt,
           sum(pax_day * nonstop_miles) AS xpm,
           sum(passengers) AS xn, sum(passengers * nonstop_miles) AS xnm
    FROM pop GROUP BY origin_metro, dest_metro
),
cm AS (
    SELECT origin_metro, dest_metro, carrier,
           cp AS carrier_metro_pax_day, ca AS carrier_metro_adj_pax_day,
           cr / nullif(cpm, 0) AS carrier_metro_yield,
           ct / nullif(cpm, 0) AS carrier_metro_total_yield,
           ct / nullif(cam, 0) AS carrier_metro_adj_total_yield, ce
    FROM csum
),
xm0 AS (
    SELECT origin_metro, dest_metro, xp AS metro_pax_day, xa AS metro_adj_pax_day,
           xr / nullif(xp, 0) AS metro_fare_pax,
           xt / nullif(xp, 0) AS metro_total_fare_pax,
           xt / nullif(xa, 0) AS metro_adj_fare_pax,
           xnm / nullif(xn, 0) AS metro_distance, xe
    FROM xsum
),
xm AS (
    SELECT *,
           metro_fare_pax / nullif(metro_distance, 0) AS metro_yield,
           metro_total_fare_pax / nullif(metro_distance, 0) AS metro_total_yield,
           metro_adj_fare_pax / nullif(metro_distance, 0) AS metro_adj_total_yield
    FROM xm0
),
mm0 AS (
    SELECT r.*, s.me, cm.ce, xm.xe, s.mp AS market_pax_day, s.ma AS market_adj_pax_day,
           s.mr / nullif(s.mp, 0) AS market_fare_pax,
           s.mt / nullif(s.mp, 0) AS market_total_fare_pax,
           s.mt / nullif(s.ma, 0) AS market_adj_fare_pax,
           cm.carrier_metro_pax_day, cm.carrier_metro_adj_pax_day, cm.carrier_metro_yield,
           cm.carrier_metro_total_yield, cm.carrier_metro_adj_total_yield,
           xm.metro_pax_day, xm.metro_adj_pax_day, xm.metro_fare_pax, xm.metro_total_fare_pax,
           xm.metro_adj_fare_pax, xm.metro_distance, xm.metro_yield, xm.metro_total_yield,
           xm.metro_adj_total_yield
    FROM rowy r
    JOIN msum s ON r.origin = s.origin AND r.dest = s.dest
    JOIN cm ON r.origin_metro = cm.origin_metro AND r.dest_metro = cm.dest_metro AND r.carrier = cm.carrier
    JOIN xm ON r.origin_metro = xm.origin_metro AND r.dest_metro = xm.dest_metro
),
mm AS (
    SELECT *,
           market_fare_pax / nullif(nonstop_miles, 0) AS market_yield,
           market_total_fare_pax / nullif(nonstop_miles, 0) AS market_total_yield,
           market_adj_fare_pax / nullif(nonstop_miles, 0) AS market_adj_total_yield,
           estimated_pax / nullif(me, 0) AS market_share,
           fare_pax / nullif(market_fare_pax, 0) AS market_fare_premium,
           total_fare_pax / nullif(market_total_fare_pax, 0) AS market_total_fare_premium,
           adj_fare_pax / nullif(market_adj_fare_pax, 0) AS market_total_flight_premium,
           ce / nullif(xe, 0) AS metro_share,
           carrier_metro_yield / nullif(metro_yield, 0) AS metro_fare_premium,
           carrier_metro_total_yield / nullif(metro_total_yield, 0) AS metro_total_fare_premium,
           carrier_metro_adj_total_yield / nullif(metro_adj_total_yield, 0) AS metro_total_flight_premium
    FROM mm0
)"""

_FULL_POP = """,
pop AS (SELECT * FROM base),"""


def _full(select: str) -> str:
    return BASE_CTES + _FULL_POP + POP_MARKET_CTES + "\n" + select


MARKET_FARES_YIELDS_SQL = _full(
    "SELECT origin, dest, carrier, nonstop_miles, " + ", ".join(MARKET_FARES_YIELDS_COLUMNS) + " FROM mm"
)
MARKET_SHARE_PREMIUMS_SQL = _full(
    "SELECT origin, dest, carrier, nonstop_miles, " + ", ".join(MARKET_SHARE_COLUMNS) + " FROM mm"
)
CARRIER_MARKET_SCORECARD_SQL = _full(
    "SELECT origin, dest, carrier, nonstop_miles, pax_day, market_pax_day, market_share, "
    "total_fare_pax, market_total_fare_pax, market_total_fare_premium FROM mm"
)
CARRIER_METRO_YIELDS_SQL = _full("SELECT * EXCLUDE (ce) FROM cm")
METRO_FARES_YIELDS_SQL = _full(
    "SELECT origin_metro, dest_metro, metro_pax_day, metro_adj_pax_day, metro_fare_pax, "
    "metro_total_fare_pax, metro_adj_fare_pax, metro_distance, metro_yield, metro_total_yield, "
    "metro_adj_total_yield FROM xm"
)
METRO_SHARE_PREMIUMS_SQL = _full(
    """SELECT cm.origin_metro, cm.dest_metro, cm.carrier,
       cm.ce / nullif(xm.xe, 0) AS metro_share,
       cm.carrier_metro_yield / nullif(xm.metro_yield, 0) AS metro_fare_premium,
       cm.carrier_metro_total_yield / nullif(xm.metro_total_yield, 0) AS metro_total_fare_premium,
       cm.carrier_metro_adj_total_yield / nullif(xm.metro_adj_total_yield, 0) AS metro_total_flight_premium
FROM cm JOIN xm ON cm.origin_metro = xm.origin_metro AND cm.dest_metro = xm.dest_metro"""
)
CARRIER_SYSTEM_PROFILE_SQL = _full(
    """SELECT carrier, CAST(count(DISTINCT (origin, dest)) AS BIGINT) AS markets,
       sum(pax_day) AS pax_day, sum(revenue_day) AS revenue_day,
       sum(total_revenue_day) AS total_revenue_day,
       sum(revenue_day) / nullif(sum(pax_day), 0) AS fare_pax,
       sum(total_revenue_day) / nullif(sum(pax_day), 0) AS total_fare_pax,
       sum(total_revenue_day) / nullif(sum(pax_day * nonstop_miles), 0) AS total_yield
FROM pop GROUP BY carrier"""
)

MARKET_CTE_NAMES = ("rowf", "rowy", "msum", "csum", "xsum", "cm", "xm0", "xm", "mm0", "mm")

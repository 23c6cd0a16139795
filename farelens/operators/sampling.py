"""How far figures from a sample of tickets may be off.

Itineraries, not records, enter the sample, each by chance on its own; so the records of
one itinerary are added up before anything is squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions import broadcast_if_small, materialize, ratio
from farelens.operators.prepare import with_complete_keys
from farelens.settings import DEFAULT_SETTINGS, Settings

ROW = ("origin", "dest", "carrier")
MARKET = ("origin", "dest")


def sampling_error(valid_tickets: DataFrame, days: int, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily passengers, share and average fare of each carrier in each market, with errors.

    ``valid_tickets`` has the itinerary in ``itin_id``.  Standard errors are rounded to four
    decimals.  A fare from a single itinerary has none.

    Residuals are squared in a second pass over the itineraries, once the averages are
    known; only the averages, one row per carrier and market, are written in between.
    """
    trips = with_complete_keys(valid_tickets).groupBy(*MARKET, "itin_id", "carrier").agg(
        F.sum(F.coalesce("passengers", F.lit(0))).alias("p"), F.sum(F.coalesce("market_fare", F.lit(0))).cast("double").alias("f"))
    trips = trips.withColumn("m", F.sum("p").over(Window.partitionBy(*MARKET, "itin_id")))
    # Over the carriers of an itinerary, p * m adds up to m squared.
    sums = trips.groupBy(*ROW).agg(F.sum("p").alias("all_p"), F.sum("f").alias("all_f"), F.sum(F.col("p") * F.col("m")).alias("pm"))
    market = Window.partitionBy(*MARKET)
    totals = materialize(sums.select(
        *ROW, F.col("all_p").alias("row_p"), F.sum("all_p").over(market).alias("market_p"), F.sum("pm").over(market).alias("market_mm"),
        ratio(F.col("all_f"), F.col("all_p")).alias("fare_pax")).withColumn("market_share", ratio(F.col("row_p"), F.col("market_p"))))
    p, m, share = F.col("p").cast("double"), F.col("m").cast("double"), F.col("market_share")
    known = ["row_p", "market_p", "market_mm", "fare_pax", "market_share"]
    rows = trips.join(broadcast_if_small(totals), list(ROW)).groupBy(*ROW, *known).agg(
        F.count("*").alias("itineraries"), F.sum(p * p).alias("pp"), F.sum(m * m).alias("mm"),
        F.sum((p - share * m) * (p - share * m)).alias("off_share"),
        F.sum((F.col("f") - F.col("fare_pax") * p) * (F.col("f") - F.col("fare_pax") * p)).alias("off_fare"),
    )
    scale = float(settings.sample_scale)
    left_out = F.lit(1 - 1 / scale)
    # Itineraries of the market on other carriers alone are off by the share of theirs.
    off_share = F.col("off_share") + share * share * (F.col("market_mm") - F.col("mm"))
    return rows.select(
        *ROW, "itineraries", ratio(F.col("row_p") * scale, F.lit(days)).alias("pax_day"),
        F.round(F.sqrt(left_out * F.col("pp")) * scale / days, 4).alias("pax_day_error"), "market_share",
        F.round(ratio(F.sqrt(left_out * off_share), F.col("market_p")), 4).alias("market_share_error"), "fare_pax",
        F.when(F.col("itineraries") > 1, F.round(ratio(F.sqrt(left_out * F.col("off_fare")), F.col("row_p")), 4)).alias("fare_pax_error"),
    )


# Reference SQL (DuckDB) over the stored tables.
SAMPLING_ERROR_SQL = """
WITH days AS (
    SELECT sum(date_diff('day', make_date(year, quarter * 3 - 2, 1),
                         CAST(make_date(year, quarter * 3 - 2, 1) + INTERVAL 3 MONTH AS DATE))) AS n
    FROM (SELECT DISTINCT year, quarter FROM market_tickets)
),
t AS (
    SELECT origin, dest, ticket_carrier AS carrier, itin_id, sum(coalesce(passengers, 0)) AS p, sum(coalesce(market_fare, 0)) AS f
    FROM market_tickets
    WHERE ticket_carrier NOT IN ('--', '99') AND origin IS NOT NULL AND dest IS NOT NULL AND nonstop_miles IS NOT NULL
    GROUP BY ALL
),
trips AS (SELECT origin, dest, itin_id, sum(p) AS m FROM t GROUP BY ALL),
own AS (SELECT origin, dest, carrier, count(*) AS itineraries, sum(p) AS all_p, sum(f) AS all_f, sum(p * p) AS pp FROM t GROUP BY ALL),
shares AS (SELECT o.*, sum(all_p) OVER (PARTITION BY origin, dest) AS all_m FROM own o),
off AS (
    SELECT s.origin, s.dest, s.carrier, sum((coalesce(t.p, 0) - s.all_p / nullif(s.all_m, 0) * x.m) ** 2) AS off_share,
           sum((t.f - s.all_f / nullif(s.all_p, 0) * t.p) ** 2) AS off_fare
    FROM shares s JOIN trips x ON s.origin = x.origin AND s.dest = x.dest
    LEFT JOIN t ON t.origin = x.origin AND t.dest = x.dest AND t.itin_id = x.itin_id AND t.carrier = s.carrier
    GROUP BY ALL
)
SELECT s.origin, s.dest, s.carrier, s.itineraries, 10 * s.all_p / n AS pax_day, round(10 * sqrt(0.9 * s.pp) / n, 4) AS pax_day_error,
       s.all_p / nullif(s.all_m, 0) AS market_share, round(sqrt(0.9 * off_share) / nullif(s.all_m, 0), 4) AS market_share_error,
       s.all_f / nullif(s.all_p, 0) AS fare_pax,
       CASE WHEN s.itineraries > 1 THEN round(sqrt(0.9 * off_fare) / nullif(s.all_p, 0), 4) END AS fare_pax_error
FROM shares s JOIN off ON s.origin = off.origin AND s.dest = off.dest AND s.carrier = off.carrier CROSS JOIN days"""

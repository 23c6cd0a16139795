"""Data-quality check: does passenger traffic balance in the two directions?

Run per delivered file, after invalid carriers are dropped and before any
consolidation, on the file's own quarter length.  It only reports; no row is ever
removed because of it.

The two directions of an unordered airport pair are summed in one grouped
aggregation keyed by (file, least(o, d), greatest(o, d)) with conditional sums,
instead of joining the two directions; the aggregation combines map-side, so the
cost is one pass over the tickets and one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import quarter_days_col, ratio
from farelens.settings import DEFAULT_SETTINGS, Settings

FILE_KEY = ("source_file", "year", "quarter")
PAIR_KEY = ("source_file", "airport_a", "airport_b")


def flow_pairs(valid_tickets: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily passengers each way of every unordered airport pair, per file.

    ``airport_a < airport_b`` in binary order; ``fwd_pax_day`` is a to b.  Same-airport
    records and records with an unknown airport are left out; null passengers count 0.
    """
    t = valid_tickets.where(
        F.col("origin").isNotNull() & F.col("dest").isNotNull() & (F.col("origin") != F.col("dest"))
    )
    pax = F.coalesce(F.col("passengers"), F.lit(0)).cast("bigint")
    forward = F.col("origin") < F.col("dest")
    agg = t.groupBy(
        *FILE_KEY,
        F.least("origin", "dest").alias("airport_a"),
        F.greatest("origin", "dest").alias("airport_b"),
    ).agg(
        F.sum(F.when(forward, pax).otherwise(F.lit(0))).alias("__fwd"),
        F.sum(F.when(~forward, pax).otherwise(F.lit(0))).alias("__back"),
    )
    days = quarter_days_col(F.col("year"), F.col("quarter"))
    scale = F.lit(float(settings.sample_scale))
    return agg.select(
        *FILE_KEY,
        "airport_a",
        "airport_b",
        F.concat_ws("-", "airport_a", "airport_b").alias("route"),
        (F.col("__fwd").cast("double") * scale / days).alias("fwd_pax_day"),
        (F.col("__back").cast("double") * scale / days).alias("back_pax_day"),
    )


def flow_imbalance(pairs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Flag pairs differing by more than both tolerances (strict comparisons).

    Both tests compare whole passengers, so a pair exactly on a tolerance is not flagged.

    The percent test is relative to the back direction; a one-way route (back = 0)
    passes it.
    """
    tol = settings.flow
    days = quarter_days_col(F.col("year"), F.col("quarter"))
    scale = F.lit(float(settings.sample_scale))
    # Daily passengers are whole sampled passengers times scale by days; undo that.
    forward, back = (F.round(F.col(c) * days / scale) for c in ("fwd_pax_day", "back_pax_day"))
    gap = F.abs(forward - back)
    diff = (forward - back) * scale / days
    pct = ratio(F.col("fwd_pax_day"), F.col("back_pax_day")) - F.lit(1.0)
    out = pairs.withColumns({"diff": diff, "pct_diff": pct})
    millionths = float(round(tol.percent_fraction * 1_000_000))
    flagged = (gap * scale > F.lit(float(tol.quantity)) * days) & (
        (back == 0) | (gap * F.lit(1e6) > back * F.lit(millionths))
    )
    return out.withColumn("flagged", F.coalesce(flagged, F.lit(False)))


def flow_imbalance_summary(flags: DataFrame) -> DataFrame:
    """Per file with at least one pair: pairs, flagged pairs and their percentage (2 dp, half-even)."""
    agg = flags.groupBy(*FILE_KEY).agg(
        F.count("*").alias("pairs"), F.count_if(F.col("flagged")).alias("flagged_pairs")
    )
    return agg.select(
        *FILE_KEY,
        F.col("pairs").cast("bigint").alias("pairs"),
        F.col("flagged_pairs").cast("bigint").alias("flagged_pairs"),
        F.bround(F.col("flagged_pairs") * F.lit(100.0) / F.col("pairs"), 2).alias("flagged_percent"),
    )


def flow_balance_check(valid_tickets: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The per-file flow summary of a batch of valid ticket records."""
    return flow_imbalance_summary(flow_imbalance(flow_pairs(valid_tickets, settings), settings))


# Reference SQL (DuckDB) over the stored ticket table.
FLOW_CTES = """
WITH valid AS (
    SELECT * FROM market_tickets
    WHERE (ticket_carrier IS NULL OR ticket_carrier NOT IN ('--', '99'))
      AND origin IS NOT NULL AND dest IS NOT NULL AND origin <> dest
),
fsum AS (
    SELECT source_file, year, quarter, least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b,
           sum(CASE WHEN origin < dest THEN coalesce(CAST(passengers AS BIGINT), 0) ELSE 0 END) AS fwd,
           sum(CASE WHEN origin > dest THEN coalesce(CAST(passengers AS BIGINT), 0) ELSE 0 END) AS back
    FROM valid GROUP BY ALL
),
fpairs AS (
    SELECT source_file, year, quarter, airport_a, airport_b, airport_a || '-' || airport_b AS route,
           CAST(fwd AS DOUBLE) * 10 / d AS fwd_pax_day, CAST(back AS DOUBLE) * 10 / d AS back_pax_day, fwd, back, d
    FROM (SELECT *, date_diff('day', make_date(year, quarter * 3 - 2, 1),
                     CAST(make_date(year, quarter * 3 - 2, 1) + INTERVAL 3 MONTH AS DATE)) AS d FROM fsum)
),
fflags AS (
    SELECT *, CAST(fwd - back AS DOUBLE) * 10 / d AS diff,
           fwd_pax_day / nullif(back_pax_day, 0) - 1 AS pct_diff
    FROM fpairs
),
fflagged AS (
    SELECT *, 10 * abs(fwd - back) > 5 * d AND (back = 0 OR 100 * abs(fwd - back) > 5 * back) AS flagged FROM fflags
),
fsummary AS (
    SELECT source_file, year, quarter, CAST(count(*) AS BIGINT) AS pairs,
           CAST(count(*) FILTER (WHERE flagged) AS BIGINT) AS flagged_pairs,
           round_even(CAST(count(*) FILTER (WHERE flagged) AS DOUBLE) * 100 / count(*), 2) AS flagged_percent
    FROM fflagged GROUP BY source_file, year, quarter
)
"""

FLOW_PAIRS_SQL = FLOW_CTES + "SELECT * EXCLUDE (fwd, back, d) FROM fpairs"
FLOW_IMBALANCE_SQL = (
    FLOW_CTES + "SELECT source_file, airport_a, airport_b, diff, pct_diff, flagged FROM fflagged"
)
FLOW_IMBALANCE_SUMMARY_SQL = FLOW_CTES + "SELECT * FROM fsummary"

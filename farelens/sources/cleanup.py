"""A clean ticket table from records as delivered: each once, with repaired carrier codes.

Unusable records are not lost: they go to a quarantine table with the reason.  Both tables
are written in one pass, as two partitions of one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.settings import DEFAULT_SETTINGS, Settings
from farelens.sources.tables import TICKET_COLUMNS

CLEAN = "clean"
QUARANTINE = "quarantine"
WHITE_SPACE = " \t\n\x0b\f\r"
_STORED = (
    "mkt_id BIGINT, copies BIGINT, year INT, quarter INT, origin STRING, dest STRING, carrier STRING, passengers BIGINT, "
    "market_fare DECIMAL(18,2), nonstop_miles DOUBLE, source_file STRING, reject_reason STRING, ticket_table STRING"
)


def clean_records(tickets: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per record id, with the number of its copies and why it is unusable, if so.

    ``tickets`` has the ticket schema and the record id ``mkt_id``.  Carrier codes lose
    white space at their ends and become upper-case.  ``reject_reason`` is
    ``invalid_carrier``, else ``missing_key`` (no origin, destination or distance), else
    NULL.  Should copies of a record differ after all, the one that sorts first is taken
    whole, so the result does not depend on the order of delivery.
    """
    repaired = tickets.withColumn("carrier", F.upper(F.btrim("carrier", F.lit(WHITE_SPACE))))
    record = F.struct(*TICKET_COLUMNS)
    once = repaired.groupBy("mkt_id").agg(F.count("*").alias("copies"), F.min(record).alias("record"))
    rows = once.select("mkt_id", "copies", "record.*")
    return rows.withColumn(
        "reject_reason",
        F.when(F.col("carrier").isin(*settings.invalid_carriers), "invalid_carrier")
        .when(F.col("origin").isNull() | F.col("dest").isNull() | F.col("nonstop_miles").isNull(), "missing_key"),
    )


def write_clean_tickets(tickets: DataFrame, path: str, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Clean the records and write both tables to a new folder ``path``."""
    table = F.when(F.col("reject_reason").isNull(), CLEAN).otherwise(QUARANTINE)
    clean_records(tickets, settings).withColumn("ticket_table", table).write.partitionBy("ticket_table").parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(path)


def read_clean_tickets(spark: SparkSession, path: str) -> DataFrame:
    """The clean table: the ticket schema every job reads, with ``mkt_id`` and ``copies``."""
    return _stored(spark, path).where(F.col("ticket_table") == CLEAN).drop("reject_reason", "ticket_table")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected records with their ``reject_reason``."""
    return _stored(spark, path).where(F.col("ticket_table") == QUARANTINE).drop("ticket_table")


# Reference SQL (DuckDB) over the stored tables.
TICKET_CLEANUP_SQL = r"""
WITH repaired AS (
    SELECT * REPLACE (upper(regexp_replace(ticket_carrier, '^\s+|\s+$', '', 'g')) AS ticket_carrier) FROM market_tickets
)
SELECT mkt_id, count(*) AS copies, any_value(year) AS year, any_value(quarter) AS quarter, any_value(origin) AS origin,
       any_value(dest) AS dest, any_value(ticket_carrier) AS carrier, CAST(any_value(passengers) AS BIGINT) AS passengers,
       CAST(any_value(market_fare) AS DECIMAL(18, 2)) AS market_fare, any_value(nonstop_miles) AS nonstop_miles,
       CASE WHEN any_value(ticket_carrier) IN ('--', '99') THEN 'invalid_carrier'
            WHEN any_value(origin) IS NULL OR any_value(dest) IS NULL OR any_value(nonstop_miles) IS NULL THEN 'missing_key'
       END AS reject_reason
FROM repaired GROUP BY mkt_id"""

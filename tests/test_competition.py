"""Market concentration and ULCC presence on hand-built markets."""

from __future__ import annotations

import pytest


def _lookups(spark):
    carriers = spark.createDataFrame(
        [("NK", 70.0, 0.125, True), ("AA", 14.0, 0.0, False), ("DL", 14.0, 0.0, False)],
        "carrier STRING, ancillary_fee DOUBLE, extra_seats DOUBLE, is_ulcc BOOLEAN",
    )
    metros = spark.createDataFrame([], "metro STRING, airport STRING, listed_order INT")
    return carriers, metros


# Made-up records: 2023 Q1 (90 days).
ROWS = [
    # AAA-BBB: AA at two distances (one carrier), DL and NK; AA and DL tie on passengers.
    ("AAA", "BBB", "AA", 30, 3000, 500),
    ("AAA", "BBB", "AA", 30, 3000, 510),
    ("AAA", "BBB", "DL", 60, 6000, 500),
    ("AAA", "BBB", "NK", 30, 1500, 500),
    # CCC-DDD: one ULCC only.
    ("CCC", "DDD", "NK", 45, 4500, 800),
    # EEE-FFF: no passengers at all.
    ("EEE", "FFF", "AA", 0, 0, 300),
]


def test_laws_on_the_stored_tables(spark, small_dir):
    from pyspark.sql import functions as F

    from farelens.plans import jobs

    conc = jobs.market_concentration(spark, small_dir).where(F.col("market_pax_day") > 0)
    eps = 1e-9
    bad = conc.where(
        (F.col("hhi") < 1 / F.col("carriers") - eps)
        | (F.col("hhi") > 1 + eps)
        | (F.col("leader_share") < 1 / F.col("carriers") - eps)
        | (F.abs(F.col("effective_competitors") * F.col("hhi") - 1) > eps)
    )
    assert conc.count() > 0 and bad.count() == 0
    presence = jobs.ulcc_market_presence(spark, small_dir)
    assert presence.where((F.col("ulcc_share") < 0) | (F.col("ulcc_share") > 1 + eps)).count() == 0
    entry = jobs.quarterly_market_entry(spark, small_dir)
    now = entry.where(F.col("change") != "exited").groupBy("year", "quarter").count()
    raw = jobs.tickets(spark, small_dir).where(
        F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("nonstop_miles").isNotNull()
        & (F.col("carrier").isNull() | ~F.col("carrier").isin("--", "99"))
    )
    # Every carrier-market of a quarter appears as entered or stayed, except in the first.
    present = raw.select("year", "quarter", "origin", "dest", "carrier").distinct()
    counts = {(r["year"], r["quarter"]): r["count"] for r in present.groupBy("year", "quarter").count().collect()}
    del counts[min(counts)]
    assert {(r["year"], r["quarter"]): r["count"] for r in now.collect()} == counts

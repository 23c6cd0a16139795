"""Edge cases of the preparation, market, distance and flow rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelens.functions import distance_band_midpoint, quarter_days_col
from farelens.operators import distance, markets
from farelens.operators.prepare import (
    analysis_days,
    consolidate_tickets,
    metro_mapping,
    valid_carriers,
)


def _empty_lookups(spark):
    carriers = spark.createDataFrame([], "carrier STRING, ancillary_fee DOUBLE, extra_seats DOUBLE, is_ulcc BOOLEAN")
    metros = spark.createDataFrame([], "metro STRING, airport STRING, listed_order INT")
    return carriers, metros


def test_quarter_lengths(spark):
    df = spark.createDataFrame([(2024, 1), (2100, 1), (2023, 2), (2023, 3), (2023, 4)], "year INT, quarter INT")
    got = [r[0] for r in df.select(quarter_days_col(F.col("year"), F.col("quarter"))).collect()]
    assert got == [91, 90, 91, 92, 92]


def test_quarter_outside_range_fails(spark):
    df = spark.createDataFrame([(2023, 5)], "year INT, quarter INT")
    with pytest.raises(Exception):
        df.select(quarter_days_col(F.col("year"), F.col("quarter"))).collect()


def test_distance_band_edges(spark):
    df = spark.createDataFrame([(0.0,), (199.0,), (199.9,), (200.0,), (740.0,)], "m DOUBLE")
    got = [r[0] for r in df.select(distance_band_midpoint(F.col("m"), 200)).collect()]
    assert got == [100.0, 100.0, 100.0, 300.0, 700.0]


def test_shares_sum_to_one_and_premiums_average_to_parity(spark, small_dir):
    from farelens.plans import jobs

    pop = jobs.population(spark, small_dir)
    m = markets.with_market_metrics(markets.by_pair(pop))
    check = m.groupBy("origin", "dest").agg(
        F.sum("market_share").alias("s"),
        (F.sum(F.col("pax_day") * F.col("market_fare_premium")) / F.sum("pax_day")).alias("w"),
        F.min("pax_day").alias("min_pax"),
        F.sum("revenue_day").alias("revenue"),
    )
    assert check.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    # Premiums are defined where every row has passengers and the market has revenue.
    defined = check.where((F.col("min_pax") > 0) & (F.col("revenue") > 0))
    assert defined.count() > 0
    assert defined.where(F.abs(F.col("w") - 1) > 1e-9).count() == 0


def test_partition_count_changes_nothing(spark, small_dir):
    from farelens.plans import jobs

    a = jobs.market_share_premiums(spark, small_dir)
    b = markets.market_share_premiums(jobs.population(spark, small_dir).repartition(3))
    keys = ["origin", "dest", "carrier", "nonstop_miles"]
    ra = {tuple(r[k] for k in keys): r["market_share"] for r in a.collect()}
    rb = {tuple(r[k] for k in keys): r["market_share"] for r in b.collect()}
    assert ra.keys() == rb.keys()
    for k in ra:
        if ra[k] is None or rb[k] is None:
            assert ra[k] is None and rb[k] is None
        else:
            assert abs(ra[k] - rb[k]) < 1e-12

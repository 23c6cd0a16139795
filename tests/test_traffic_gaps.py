"""Expected traffic between metros on small tables, made up for the tests."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farelens.operators.traffic_gaps import metro_traffic_gaps

RATES = "origin string, dest string, carrier string, nonstop_miles double, pax_day double"


def _gaps(spark, rows, metros=()):
    areas = spark.createDataFrame(list(metros), "listed_order int, airport string, metro string")
    rates = spark.createDataFrame(rows, RATES).withColumn("passengers", F.col("pax_day").cast("long"))
    found = metro_traffic_gaps(rates, areas).collect()
    return {(r["origin_metro"], r["dest_metro"]): r for r in found}


def _fitted_in_turn(rows):
    """The same fit by scaling origins, destinations and bands in turn until nothing moves."""
    actual = {(o, d, 200 * (miles // 200) + 100): pax for o, d, _, miles, pax in rows}
    fit = dict.fromkeys(actual, 1.0)
    for _ in range(5_000):
        for side in range(3):
            want, have = defaultdict(float), defaultdict(float)
            for key in actual:
                want[key[side]] += actual[key]
                have[key[side]] += fit[key]
            fit = {key: x * want[key[side]] / have[key[side]] for key, x in fit.items()}
    return {key[:2]: x for key, x in fit.items()}


def _network():
    """Eight metros on a line, with uneven traffic and a few pairs that nobody flies."""
    return [
        (f"M{a}", f"M{b}", "XX", 130.0 * abs(a - b), float(1 + (7 * a + 11 * b) % 13) * (40.0 if a * b == 6 else 1.0))
        for a, b in itertools.permutations(range(8), 2) if (a + 2 * b) % 7
    ]


def test_equals_a_fit_of_one_side_after_the_other(spark):
    rows = _network()
    want, got = _fitted_in_turn(rows), _gaps(spark, rows)
    assert {k: r["expected_pax_day"] for k, r in got.items()} == pytest.approx(want, rel=1e-8)
    assert all(r["traffic_ratio"] == pytest.approx(r["pax_day"] / r["expected_pax_day"]) for r in got.values())


def test_more_passengers_everywhere_change_no_ratio(spark):
    rows = _network()
    before, after = _gaps(spark, rows), _gaps(spark, [(*r[:4], r[4] * 1000) for r in rows])
    assert {k: r["traffic_ratio"] for k, r in after.items()} == pytest.approx({k: r["traffic_ratio"] for k, r in before.items()}, rel=1e-9)


def test_airports_of_a_metro_count_together_and_not_with_each_other(spark):
    metros = [(1, "AAA", "City"), (2, "AAB", "City")]
    got = _gaps(spark, [
        ("AAA", "AAB", "XX", 20.0, 9.0),
        ("AAA", "BBB", "XX", 100.0, 3.0),
        ("AAB", "BBB", "YY", 500.0, 1.0),
        ("BBB", "AAA", "XX", 100.0, 0.0),
        ("CCC", "BBB", "XX", 700.0, 5.0),
    ], metros)
    assert {k: tuple(r)[2:4] for k, r in got.items()} == {("City", "BBB"): (300.0, 4.0), ("CCC", "BBB"): (700.0, 5.0)}
    # Each of these origins has a single destination, which must carry its total.
    assert [r["traffic_ratio"] for r in got.values()] == pytest.approx([1.0, 1.0])


def test_a_distance_at_the_edge_of_a_band_belongs_to_the_next_one(spark):
    rows = [("AAA", "BBB", c, 1000.0, n * 10 / 366) for c, n in zip("PQRSTUV", (1, 2, 3, 5, 7, 11, 13))]
    rates = spark.createDataFrame(rows, RATES).withColumn("passengers", F.round(F.col("pax_day") * 36.6).cast("long"))
    found = metro_traffic_gaps(rates, spark.createDataFrame([], "listed_order int, airport string, metro string"))
    assert [r["metro_distance_bucket"] for r in found.collect()] == [1100.0]


def test_without_traffic_there_is_no_pair(spark):
    assert _gaps(spark, []) == {}

"""Fares, mergers, connections and cleaned records on small hand-built tickets.

All ticket records here are made up for the tests.
"""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest

from farelens.operators import connections
from farelens.operators.prepare import consolidate_tickets


def _network(scale=1):
    """Two unlinked groups of carriers over ten markets, and one carrier on its own."""
    pick = random.Random(7)
    rows = []
    for market in range(10):
        group = ("AA", "BB", "CC", "DD") if market < 7 else ("XX", "YY")
        for carrier in pick.sample(group, pick.randint(2, len(group))):
            pax = pick.randint(1, 200)
            rows.append((f"O{market}", "HUB", carrier, pax, pax * pick.randint(40, 400) * scale, 500 + market))
    return rows + [("ZZA", "ZZB", "ZZ", 10, 1000 * scale, 300), ("O0", "HUB", "AA", 0, 100, 500), ("O1", "HUB", "FR", 5, 0, 500)]


def test_connections_count_a_record_once_per_role(spark):
    trips = [("AAA:HUB:BBB", "XX", 9), ("AAA:HUB:CCC:HUB:BBB", "XX", 18), ("HUB:AAA:HUB:BBB", "XX", 27), ("HUB:BBB", "XX", None),
             ("CCC", "YY", 9), (None, "YY", 9)]
    df = spark.createDataFrame(trips, "airport_group string, carrier string, passengers bigint")
    got = {(r["airport"], r["carrier"]): tuple(r)[2:] for r in connections.connecting_traffic(df, 90).collect()}
    assert got == {
        ("AAA", "XX"): (3, 3, 0.5), ("HUB", "XX"): (6, 3, 6 / 9), ("BBB", "XX"): (0, 6, 0), ("CCC", "XX"): (2, 0, 1),
        ("CCC", "YY"): (0, 1, 0),
    }

"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from farelens.llm.components import connected_components


def _expected(links):
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return sorted((x, find(x)) for x in {x for a, b in links if a != b for x in (a, b)})


def test_chains_stars_and_random_links(spark):
    pick = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(200, 200 + i) for i in range(40)]
    links += [(pick.randrange(300, 340), pick.randrange(300, 340)) for _ in range(25)] + [(5, 4), (4, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == _expected(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []

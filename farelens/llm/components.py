"""Connected components of links between ids, without gathering any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.execution import materialize

# The links are held in one partition per so many, and at least in FEWEST_PARTITIONS.
# Every exchange writes files per partition it reads, which would outweigh few links.
LINKS_PER_PARTITION = 100_000
FEWEST_PARTITIONS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns id, component_id.

    ``edges`` has the columns a and b.  Each round hangs every id's larger neighbours on
    its smallest neighbour, then its smaller ones, until the links form stars around the
    smallest ids.  A round is a minimum per id and a join; rows never multiply, and a
    hub with many links is only a long run of rows.  Ids without links are not returned.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _fingerprint(links)
    # Their number never grows from here on.
    parts = max(FEWEST_PARTITIONS, before[0] // LINKS_PER_PARTITION)
    links = links.coalesce(parts)
    while True:
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours of each id now hang on the smallest id around it.
        large = materialize(links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).coalesce(parts))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        # Smaller neighbours, and the id itself, hang on the smallest of them.
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = materialize(small.where("a <> b").distinct().coalesce(parts))
        # Both steps kept every link exactly when each id has one neighbour and no root hangs.
        after = _fingerprint(links)
        if after == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        before = after


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and a 128-bit hash of their set, whatever their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())

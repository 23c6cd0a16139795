"""All pairs of similar embeddings, found by walking two cover trees at once.

Vectors of a label are divided among pivots into blocks of bounded size.  For each pair
of blocks that lie close enough, a task builds a cover tree per block: nested levels of
centres whose radius halves from level to level.  It walks both trees together and drops
a pair of nodes when their centres are farther apart than both covering radii plus the
threshold, so no similar pair is lost.  The pairs left at the leaves are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.execution import materialize
from farelens.llm.arrowmap import with_batch_columns
from farelens.llm.components import connected_components

COSINE = 0.93
# A block travels once for each block it meets, so larger ones move less data.
BLOCK_ROWS = 8192
# At most about this many pivots are sent to the tasks.
MAX_PIVOTS = 4096
RADII = (1.0, 0.5, 0.25, 0.125)
# Distances computed at once between the nodes of two trees, and leaf pairs handed on at once.
_CELLS, _PAIRS = 1 << 20, 1 << 16
_CENTRES = 64


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distance of each unit vector in x to each one in y."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (x @ y.T)))


def _cover(unit: np.ndarray, members: np.ndarray, radius: float):
    """Divide members among centres: the first one left takes all that lie within the radius."""
    while len(members):
        gaps = _apart(unit[members[:_CENTRES]], unit[members])
        free = np.ones(len(members), dtype=bool)
        for k, gap in enumerate(gaps):
            if free[k]:
                near = free & (gap <= radius)
                near[k] = True
                yield members[near], float(gap[near].max())
                free &= ~near
        members = members[free]


class CoverTree:
    """Levels of (centres, covering radii, first child, number of children) over unit vectors."""

    def __init__(self, unit: np.ndarray):
        self.unit, self.levels = unit, []
        nodes = [np.arange(len(unit))]
        reach = [2.0]
        for radius in (*RADII, 0.0):
            below, below_reach, first = [], [], []
            for members in nodes:
                first.append(len(below))
                if radius and len(members) > 1:
                    for part, far in _cover(unit, members, radius):
                        below.append(part)
                        below_reach.append(far)
                else:
                    below += [members[k : k + 1] for k in range(len(members))]
                    below_reach += [0.0] * len(members)
            first.append(len(below))
            self.levels.append((np.array([m[0] for m in nodes]), np.array(reach), np.array(first[:-1]), np.diff(first)))
            nodes, reach = below, below_reach
        self.leaves = np.array([m[0] for m in nodes])


def _children(first: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Child nodes of some nodes, and the place of each child's parent among them."""
    parent = np.repeat(np.arange(len(first)), number)
    return np.arange(len(parent)) + (first - np.cumsum(number) + number)[parent], parent


def close_pairs(a: CoverTree, b: CoverTree, limit: float):
    """Yield arrays of leaf pairs (row in a, row in b) that may lie within ``limit``.

    Each step takes some nodes of both trees and a matrix that says which pairs of their
    parents are still open.
    """
    root = np.zeros(1, dtype=np.int64)
    todo = [(0, root, root, np.ones((1, 1), dtype=bool), root, root)]
    while todo:
        level, i, j, open_above, up_i, up_j = todo.pop()
        near = open_above[np.ix_(up_i, up_j)]
        if level == len(a.levels):
            x, y = np.nonzero(near)
            for k in range(0, len(x), _PAIRS):
                yield a.leaves[i[x[k : k + _PAIRS]]], b.leaves[j[y[k : k + _PAIRS]]]
            continue
        (ca, ra, fa, na), (cb, rb, fb, nb) = a.levels[level], b.levels[level]
        near &= _apart(a.unit[ca[i]], b.unit[cb[j]]) <= ra[i][:, None] + rb[j] + limit + 1e-6
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if len(rows):
            i, j, near = i[rows], j[columns], near[np.ix_(rows, columns)]
            (i, up_i), (j, up_j) = _children(fa[i], na[i]), _children(fb[j], nb[j])
            height = max(1, _CELLS // len(j))
            todo += [(level + 1, i[k : k + height], j, near, up_i[k : k + height], up_j) for k in range(0, len(i), height)]


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join linked rows; ``root`` names the first row of each row's group."""
    while True:
        x, y = root[i], root[j]
        apart = x != y
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _links(table: pa.Table, cosine: float) -> pa.Table:
    """Weighted link counts of the vectors of two blocks, and a smallest linked id for each."""
    table = table.sort_by("id")
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    side = table["side"].to_numpy()
    raw = (table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
    norms = np.sqrt(np.einsum("ij,ij->i", raw, raw))
    unit = raw / norms[:, None]
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if (side == 1).any() else left
    one = CoverTree(unit[left])
    two = one if right is left else CoverTree(unit[right])
    count, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for i, j in close_pairs(one, two, float(np.sqrt(2 - 2 * cosine))):
        i, j = left[i], right[j]
        if right is left:
            i, j = i[i < j], j[i < j]
        alike = np.einsum("ij,ij->i", raw[i], raw[j]) / (norms[i] * norms[j]) >= cosine
        i, j = i[alike], j[alike]
        np.add.at(count, i, copies[j])
        np.add.at(count, j, copies[i])
        _merge(root, i, j)
    linked = count > 0
    return pa.table({"id": ids[linked], "n": count[linked], "least": ids[root[linked]]})


def _blocks(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors with their nearest pivot of the same label and the distance to it; pivots.

    Pivots are a random part of the vectors.  A label without any has one block, which
    reaches everywhere.
    """
    share = min(1 / BLOCK_ROWS, MAX_PIVOTS / max(1, classes.count())) * 2
    chosen = classes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(share * (1 << 40))).select("space", "vector").collect()
    pivots: dict[str, list] = {}
    for number, row in enumerate(chosen):
        pivots.setdefault(row["space"], []).append((number, np.array(row["vector"]) / np.linalg.norm(row["vector"])))
    shared = classes.sparkSession.sparkContext.broadcast({k: (np.array([n for n, _ in v]), np.stack([x for _, x in v])) for k, v in pivots.items()})

    def step(batch: pa.RecordBatch):
        number, gap = np.full(len(batch), -1), np.full(len(batch), 2.0)
        spaces, vectors = np.array(batch.column("space").to_pylist(), dtype=object), batch.column("vector")
        for space in set(spaces) & set(shared.value):
            rows = np.flatnonzero(spaces == space)
            numbers, centres = shared.value[space]
            x = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)
            near = (x / np.linalg.norm(x, axis=1)[:, None]) @ centres.T
            number[rows], gap[rows] = numbers[near.argmax(axis=1)], np.sqrt(np.maximum(0, 2 - 2 * near.max(axis=1)))
        return [pa.array(number), pa.array(gap)]

    out = with_batch_columns(classes, lambda: step, [T.StructField("pivot", T.LongType()), T.StructField("gap", T.DoubleType())])
    centres = [(n, x.tolist()) for v in pivots.values() for n, x in v]
    return out, classes.sparkSession.createDataFrame(centres, "pivot long, centre array<double>")


def similar_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE) -> DataFrame:
    """Links and group of every vector: columns row_key, n_links, component_id.

    Two vectors are linked when their labels are equal and not null and their cosine, in
    double precision, reaches ``cosine``.  component_id is the smallest id reachable by
    links.  Vectors that are null, empty, zero or hold null or non-finite components, and
    rows without an id or a label, are linked with nothing.
    """
    number = F.col("vector")
    rows = df.select(F.col(key).cast("long").alias("row_key"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    rows = rows.withColumn("sound", F.coalesce(sound & F.col("label").isNotNull() & F.col("row_key").isNotNull(), F.lit(False)))
    # Only vectors of one length and label share a space.
    rows = rows.withColumn("space", F.concat_ws("/", F.size("vector"), "label"))
    classes = materialize(rows.where("sound").groupBy("space", "vector").agg(F.min("row_key").alias("id"), F.count("*").alias("copies")))
    placed, centres = _blocks(classes)
    placed = materialize(placed)
    sizes = placed.groupBy("space", "pivot").agg(F.count("*").alias("n"), F.max("gap").alias("reach"))
    parts = sizes.withColumn("parts", F.ceil(F.col("n") / BLOCK_ROWS))
    placed = placed.join(parts.select("space", "pivot", "parts"), ["space", "pivot"]).withColumn("part", F.pmod(F.xxhash64("id", "pivot"), F.col("parts")))

    blocks = parts.join(centres, "pivot", "left").select("space", "pivot", "reach", "centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    other = blocks.select("space", *[F.col(c).alias(f"{c}_2") for c in ("pivot", "reach", "centre", "part")])
    squares = F.aggregate(F.zip_with("centre", "centre_2", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)
    meet = F.coalesce(F.sqrt(squares), F.lit(0.0)) <= F.col("reach") + F.col("reach_2") + float(np.sqrt(2 - 2 * cosine)) + 1e-6
    pairs = materialize(
        blocks.join(other, "space").where((F.struct("pivot", "part") <= F.struct("pivot_2", "part_2")) & meet)
        .select("space", "pivot", "part", "pivot_2", "part_2", F.xxhash64("space", "pivot", "part", "pivot_2", "part_2").alias("pair")))
    left = placed.join(pairs.select("space", "pivot", "part", "pair"), ["space", "pivot", "part"]).withColumn("side", F.lit(0))
    apart = pairs.where("pivot <> pivot_2 OR part <> part_2").select("space", F.col("pivot_2").alias("pivot"), F.col("part_2").alias("part"), "pair")
    right = placed.join(apart, ["space", "pivot", "part"]).withColumn("side", F.lit(1))
    columns = ["pair", "side", "id", "copies", "vector"]
    found = materialize(left.select(columns).union(right.select(columns)).groupBy("pair").applyInArrow(
        lambda table: _links(table, cosine), "id long, n long, least long"))

    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    known = classes.join(counts, "id", "left").join(components, "id", "left").select(
        "space", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    linked = rows.where("sound").join(known, ["space", "vector"]).select("row_key", "n_links", "component_id")
    return linked.union(rows.where("NOT sound").select("row_key", F.lit(0).cast("long"), "row_key"))

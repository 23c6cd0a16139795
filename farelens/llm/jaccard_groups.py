"""Exact Jaccard links between documents over word shingles, found through groups.

Documents that are clearly alike are first gathered in groups around a leader.  A matrix
then says which groups hold which of their documents' rare shingles.  The overlap of two
groups in that matrix bounds the overlap of any two of their documents, and only groups
whose bound reaches the threshold are opened and compared document by document.

Why no link is lost: sort all shingles from rare to common.  Two sets with a Jaccard
similarity of t or more share one of the first n - ceil(t * n) + 1 shingles of each, so
their groups meet in the matrix.  Any order gives the same links; the rarer the leading
shingles, the fewer groups meet by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.execution import materialize
from farelens.llm.arrowmap import then_release_memory
from farelens.llm.components import connected_components
from farelens.llm.wordhash import SPACE_SEPARATED, groups, mix, shingles, word_hashes

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
# Shingle frequencies are counted in this many slots, whatever the size of the corpus.
FREQUENCY_SLOTS = 1 << 18
# Seeds of the hash orders whose lowest shingles bring similar documents together.
LEADER_SEEDS = np.array([0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7, 0xA24BAED4963EE407, 0x9FB21C651E98DF25], dtype=np.uint64)
# A leader is proposed to a document when this many of those shingles agree.
LEADER_AGREEMENT = 2
# Documents are narrowed down by a broadcast of at most this many id hashes.
ID_SLOTS = 1 << 18

# Groups that hold one shingle and are paired in one row.
GROUPS_PER_ROW = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; empty without words."""
    out = []
    for _, part in groups(texts):
        hashes, bounds = word_hashes(part, SPACE_SEPARATED)
        for first, last in zip(bounds[:-1], bounds[1:]):
            found = np.sort(shingles(hashes[first:last], width))
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found)
    return out


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, as shingle sets take more room than their texts."""
    for batch in batches:
        for first, part in groups(batch.column("text")):
            yield batch.slice(first, len(part))


def _slot(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(20)).astype(np.int64) % FREQUENCY_SLOTS


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold the shingles of each slot."""

    def run(batches):
        total = np.zeros(FREQUENCY_SLOTS, dtype=np.int64)
        for batch in _few_texts(batches):
            for found in shingle_sets(batch.column("text"), width):
                np.add.at(total, _slot(found), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    counted = docs.select("text").mapInArrow(then_release_memory(run), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(FREQUENCY_SLOTS, dtype=np.int64)
    out[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return out


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, 128-bit hash of its set, leader keys and rare shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, width))

    def run(batches):
        for batch in _few_texts(batches):
            sizes, one, two, keys, rare = [], [], [], [], []
            for found in shingle_sets(batch.column("text"), width):
                n = len(found)
                sizes.append(n)
                one.append(int(mix(found).sum(dtype=np.uint64).view(np.int64)) if n else 0)
                two.append(int(mix(found ^ LEADER_SEEDS[0]).sum(dtype=np.uint64).view(np.int64)) if n else 0)
                keys.append([mix(found ^ seed).min().view(np.int64) for seed in LEADER_SEEDS] if n else [])
                leading = n - -(-percent * n // 100) + 1 if n else 0
                rare.append(found[np.argsort(shared.value[_slot(found)], kind="stable")[:leading]].view(np.int64))
            ends = np.cumsum([0, *map(len, rare)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                pa.array(keys, pa.list_(pa.int64())),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *rare]))),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "rare"])

    return docs.mapInArrow(then_release_memory(run), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, rare array<long>")


def _verified(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose documents reach the threshold, compared exactly.

    Shingle sets are made again from the texts of the documents in ``pairs`` alone.
    """
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select(F.col("b").alias("doc_id"))).distinct()
    slot = lambda: F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    near = docs.where("doc_id IS NOT NULL").withColumn("slot", slot()).join(
        F.broadcast(ids.select(slot().alias("slot")).distinct()), "slot", "left_semi").drop("slot")

    def to_sets(batches):
        for batch in _few_texts(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "grams"])

    sets = materialize(near.join(ids, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(then_release_memory(to_sets), "doc_id long, grams binary"))

    def compare(batches):
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                common = np.count_nonzero(both[1:] == both[:-1])
                kept.append(len(x) > 0 and 100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    joined = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("y")), "b")
    return materialize(joined.select("a", "b", "x", "y").mapInArrow(then_release_memory(compare), "a long, b long"))


def _group_pairs(matrix: DataFrame, percent: int, most: int = GROUPS_PER_ROW) -> DataFrame:
    """Pairs of groups (g, h) whose overlap in the matrix allows a link between documents.

    Each entry carries the smallest and largest set of its group.  If a set of x and one
    of y shingles reach the threshold t, they share at least t * (x + y) / (1 + t) of
    them, all but t * max(x, y) of those among their rare ones.
    """
    t = percent / 100
    least = lambda small, large: t / (1 + t) * (F.col(small) + F.col(large)) - t * F.col(large)
    met = matrix.groupBy("shingle").agg(F.sort_array(F.collect_set(F.struct("g", "low", "high"))).alias("met")).where(F.size("met") > 1)
    # The groups of a common shingle are paired block by block, as each row copies its lists.
    blocks = F.when(F.size("met") <= most, F.array("met")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size("met"), F.lit(most)), lambda first: F.slice("met", first, most)))
    pairs = (
        met.select(blocks.alias("blocks")).select("blocks", F.posexplode("blocks").alias("own", "later"))
        .select("own", "later", F.posexplode(F.slice("blocks", F.lit(1), F.col("own") + 1)).alias("other", "earlier"))
        .select("own", "other", "earlier", F.posexplode("later").alias("at", "h"))
        .select("h", F.explode(F.filter(
            F.when(F.col("own") == F.col("other"), F.slice("earlier", F.lit(1), F.col("at"))).otherwise(F.col("earlier")),
            lambda g: (g["high"] >= t * F.col("h.low") - 1e-6) & (F.col("h.high") >= t * g["low"] - 1e-6))).alias("g"))
        # These rows are by far the most, so each holds only its groups and what they have to share.
        .select(F.col("g.g").alias("g"), F.col("h.g").alias("h"),
                F.ceil(F.least(least("g.low", "h.high"), least("h.low", "g.high")) - 1e-6).alias("needed"))
        .groupBy("g", "h", "needed").agg(F.count("*").alias("shared"))
    )
    return pairs.where("shared >= needed").select("g", "h")


def similar_groups(df: DataFrame, text: str = "text", key: str = "doc_id",
                   width: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Set size and group of every document: columns doc_id, n_shingles, component_id.

    Two documents are linked when their sets of distinct ``width``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more; component_id is the smallest id
    reachable by links.  A text of fewer words is one shingle; one without words (null,
    empty, white space) is linked with nothing.  Rows that repeat an id count as one
    document with several texts.  A row without an id gets its size and no component.
    """
    docs = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = materialize(_signatures(docs, width, percent))
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Documents with equal sets are one class, which its smallest id stands for.
    classes = materialize(filled.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")))

    entries = classes.select("id", F.posexplode("keys").alias("seed", "lowest"))
    leaders = entries.groupBy("seed", "lowest").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    proposed = (
        entries.join(leaders, ["seed", "lowest"]).where("id <> leader").groupBy("id", "leader").agg(F.count("*").alias("n"))
        .where(F.col("n") >= LEADER_AGREEMENT).select(F.col("id").alias("a"), F.col("leader").alias("b"))
    )
    links = _verified(docs, materialize(proposed), width, percent)
    grouped = connected_components(links)

    members = materialize(classes.select("id", "n", "set_a", "set_b").join(grouped, "id", "left").withColumn("g", F.coalesce("component_id", "id")).drop("component_id"))
    sizes = members.groupBy("g").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    matrix = filled.select(F.col("doc_id").alias("id"), "set_a", "set_b", "rare").join(
        members.join(sizes, "g").drop("n"), ["id", "set_a", "set_b"]).select("g", "low", "high", F.explode("rare").alias("shingle"))
    opened = materialize(_group_pairs(matrix, percent))
    t = percent / 100
    pairs = (
        opened.join(members.select("g", F.col("id").alias("a"), F.col("n").alias("x")), "g")
        .join(members.select(F.col("g").alias("h"), F.col("id").alias("b"), F.col("n").alias("y")), "h")
        .where((F.col("x") >= t * F.col("y") - 1e-6) & (F.col("y") >= t * F.col("x") - 1e-6)).select("a", "b")
    )

    links = links.union(_verified(docs, materialize(pairs), width, percent))
    # An id that comes with several texts belongs to the classes of all of them.
    named = filled.select("doc_id", "set_a", "set_b").join(classes.select("set_a", "set_b", "id"), ["set_a", "set_b"])
    several = named.groupBy("doc_id").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    links = links.union(named.join(several.select("doc_id"), "doc_id").select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    components = connected_components(links)

    of_class = classes.select("set_a", "set_b", "id").join(components, "id", "left").select(
        "set_a", "set_b", F.coalesce("component_id", "id").alias("component_id"))
    linked = signed.where("n_shingles > 0").join(of_class, ["set_a", "set_b"], "left")
    return linked.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")).union(
        signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))

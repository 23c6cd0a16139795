"""Balanced shards by vector bin packing of groups of equal texts.

Every group has a demand in bytes, words and rows.  Groups are placed from large to
small, each in the shard where the dot product of its demand with what the shard has left
is highest.  Only a bounded list is placed one by one: the groups that weigh a noticeable
part of a shard, and all others in a fixed number of parcels by their hash.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.execution import materialize

SHARDS = 24
PARCELS = 8192
# A group of more than this part of a shard is placed on its own; there are at most
# three (measures) times shards times its inverse of them.
OWN_PLACE = 1 / 64
# A group of copies larger than this part of a shard is split, or no balance is possible.
SPLIT_FROM = 1 / 4
# Fewer copies than this stay together if they fit a shard and are light in bytes: so few
# rows more in one shard cost its readers nothing.
SPLIT_ROWS = 500
CELLS = 256
# Bytes come first: readers of a shard wait for its bytes, and a tiny text weighs far more
# as a row than in bytes.
WEIGHTS = np.array([1.0, 1e-3, 1e-3])


def place(demands: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each demand vector, each measure being a share of the whole."""
    out, left = np.zeros(len(demands), dtype=np.int64), np.full((shards, demands.shape[1]), 1 / shards)
    for k in np.argsort(-demands[:, 0], kind="stable"):
        out[k] = np.argmax(left @ (demands[k] * WEIGHTS))
        left[out[k]] -= demands[k]
    return out


def _numbered(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0: those of each cell behind the cells before it."""
    before = Window.partitionBy(key).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = df.groupBy(key, "cell").agg(F.count("*").alias("n")).select(
        key, "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy(key, "cell").orderBy(*order))
    return df.withColumn("within", within).join(F.broadcast(cells), [key, "cell"]).withColumn(
        name, F.col("ahead") + F.col("within") - 1).drop("cell", "within", "ahead")


def balanced_shards(df: DataFrame, text: str = "text", key: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """Columns row_key, size (UTF-8 bytes plus 8), text_crc32, shard and slot of every row.

    Slots count from 0 without gaps in each shard.  A null text counts as empty.  Equal
    texts share a shard unless they are too many for one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(
        F.col(key).alias("row_key"), F.octet_length(body).cast("long").alias("bytes"), F.crc32(body).alias("text_crc32"),
        (F.length(body) - F.length(F.replace(body, F.lit(" "))) + 1).cast("long").alias("words"), F.xxhash64(body).alias("group"),
        F.monotonically_increasing_id().alias("position"),
    ).withColumn("size", F.col("bytes") + 8)
    rows = materialize(rows.drop("bytes"))
    measures = ["size", "words", "rows"]
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    groups = materialize(rows.groupBy("group").agg(*sums))
    whole = groups.agg(*[F.sum(m).alias(m) for m in measures]).first()
    if not whole["rows"]:
        return rows.select("row_key", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    share = F.greatest(*[F.col(m) / whole[m] for m in measures]) * shards
    too_heavy = (F.col("size") / whole["size"] * shards > SPLIT_FROM) | (share > 1) | ((share > SPLIT_FROM) & (F.col("rows") >= SPLIT_ROWS))
    heavy = groups.where(share > OWN_PLACE).withColumn(
        "chunks", F.when(too_heavy, F.least("rows", F.ceil(share / SPLIT_FROM))).otherwise(1)).collect()
    # Numbers below PARCELS are parcels; each chunk of a heavy group has one of its own.
    demands, first, starts = np.zeros((PARCELS, 3)), PARCELS, []
    parcel = F.pmod("group", F.lit(PARCELS))
    for r in groups.where(share <= OWN_PLACE).groupBy(parcel.alias("parcel")).agg(*[F.sum(m).alias(m) for m in measures]).collect():
        demands[r["parcel"]] = [r[m] / whole[m] for m in measures]
    for r in heavy:
        starts.append((r["group"], first, r["chunks"]))
        # Copies are dealt in turn, so the first chunks have one more if they do not come out even.
        copies = (r["rows"] + r["chunks"] - 1 - np.arange(r["chunks"])) // r["chunks"]
        demands = np.concatenate([demands, np.outer(copies / r["rows"], [r[m] / whole[m] for m in measures])])
        first += r["chunks"]
    session = df.sparkSession
    units = session.createDataFrame([(k, int(s)) for k, s in enumerate(place(demands, shards))], "unit long, shard int")
    own = session.createDataFrame(starts, "group long, first long, chunks long")
    owned = rows.join(F.broadcast(own), "group", "left")
    split = owned.where("chunks > 1").withColumn("cell", F.pmod(F.hash("position"), F.lit(CELLS)))
    dealt = _numbered(split, "group", ["position"], "copy").withColumn("unit", F.col("first") + F.col("copy") % F.col("chunks"))
    whole_groups = owned.where("chunks IS NULL OR chunks = 1").withColumn("unit", F.coalesce("first", parcel))
    columns = ["row_key", "size", "text_crc32", "unit"]
    placed = materialize(
        whole_groups.select(columns).union(dealt.select(columns))
        .join(F.broadcast(units), "unit").withColumn("cell", F.pmod(F.hash("row_key", "text_crc32"), F.lit(CELLS)))
        .select("row_key", "size", "text_crc32", "shard", "cell"))
    return _numbered(placed, "shard", ["row_key", "text_crc32"], "slot").select("row_key", "size", "text_crc32", "shard", "slot")

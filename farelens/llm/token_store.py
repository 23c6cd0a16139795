"""Token ids of documents in ORC files that are read by stripe and searched by id.

Files hold documents in ascending id order.  ORC writes the ids with integer run-length
encoding, keeps row indexes, and a Bloom filter on the document id lets a reader skip the
stripes and row groups that cannot hold a document it asks for.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.arrowmap import then_release_memory
from farelens.llm.subword import encoder
from farelens.llm.wordhash import groups

ORC_OPTIONS = {
    "compression": "zstd", "orc.create.index": "true", "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(df: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Tokenize every text, append ``end_id`` and write the ids in ascending id order.

    Columns: doc_id, part (number of the file in order), part_start (ids before the
    document in its file), n_tokens, token_ids.  A null or empty text is the end id
    alone.  Null ids come first, and rows with equal ids follow the order of a text hash.
    """
    ordered = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def run(batches):
        encode, part, total = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in groups(batch.column("text")):
                ids, starts = encode.encode(texts.to_pylist(), end_id)
                n = len(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, n), pa.array(np.full(n, part, np.int32)), pa.array(total + starts[:-1]),
                    pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32))),
                ], names=["doc_id", "part", "part_start", "n_tokens", "token_ids"])
                total += len(ids)

    tokens = ordered.mapInArrow(then_release_memory(run), "doc_id long, part int, part_start long, n_tokens long, token_ids array<int>")
    tokens.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents with start, the number of ids of all documents before each one."""
    files = spark.read.orc(path)
    # One row per file, so a window without partitions is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    return files.join(F.broadcast(ahead), "part").select(
        "doc_id", (F.col("ahead") + F.col("part_start")).alias("start"), "n_tokens", "token_ids")


def documents_by_id(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """Only the given documents; the filter reaches the files' Bloom filters and indexes."""
    return spark.read.orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "n_tokens", "token_ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace token_ids by ids_crc32, over the ids as little-endian unsigned 32-bit integers."""

    def run(batches):
        for batch in batches:
            ids = batch.column("token_ids")
            flat, ends = np.asarray(ids.values).astype("<i4", copy=False), np.asarray(ids.offsets)
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(then_release_memory(run), "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Raw documents to packed training sequences, in five stages.

Each stage takes all documents the one before it kept, and its result is written as
Parquet and read again before the next one starts, so a stopped run can go on from the last
table and no stage's plan grows with the others.  All stages but the last return the
columns of ``documents`` unchanged, whatever their names.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.execution import broadcast_if_small, materialize, scratch_path
from farelens.llm import decontaminate, jaccard_groups, language_id, packing, toxicity
from farelens.llm.queries import labelled_texts, vocabulary

TOXIC_FROM = 0.7


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column next to its text, safe from the names of computed columns."""
    return docs.select(F.struct("*").alias("document"), F.col("text"))


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that read like no learned language.

    Without any labelled document nothing is learned, and nothing is dropped.
    """
    models = language_id.train(docs)
    if not models.languages:
        return docs
    return language_id.identify(_whole_rows(docs), models, keep=["document"]).where("NOT lang_rejected").select("document.*")


def civil_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches 0.7."""
    grammar = toxicity.train(labelled_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "toxic"))
    return toxicity.score(_whole_rows(docs), grammar, keep=["document"]).where(F.col("toxicity") < TOXIC_FROM).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Ids that are repeated or null do not tell rows apart, so such rows go by a hash of their
    id and text instead.  Different texts under one id are different documents, and equal
    ones are copies.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select(F.struct("doc_id").alias("id"), F.lit(True).alias("again"))
    # A struct equals another one also where both ids are null.
    marked = _whole_rows(docs).withColumn("id", F.struct("document.doc_id")).join(broadcast_if_small(materialize(repeated)), "id", "left")
    # Such a hash is large, so that a row with an id of its own is the one that stays.
    own = F.xxhash64("id.doc_id", "text").bitwiseAND(F.lit((1 << 63) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = marked.select("document", "text", "again", F.when(F.col("again"), own).otherwise(F.col("id.doc_id")).alias("row_key"))
    groups = jaccard_groups.similar_groups(keyed, key="row_key")
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_key")).distinct()
    kept = keyed.join(copies, "row_key", "left_anti")
    once = kept.where("again IS NULL").select("document.*")
    return once.union(kept.where("again").dropDuplicates(["row_key", "text"]).select("document.*"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage of 10 words or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.find_overlap(_whole_rows(docs), benchmark, keep=["document"]).where("n_hit = 0").select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 4096 tokens, one row per piece of a document, with its ids."""
    return packing.pack_texts(docs, vocabulary("word_bpe_49k.json"), end_id=2).withColumnRenamed("row_key", "doc_id")


STAGES = [
    ("language_id", recognised_language),
    ("toxicity", civil_text),
    ("near_duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("packing", packed),
]


def _finished(spark: SparkSession, folder: str, name: str) -> str | None:
    """The table that an earlier run of a stage completed in ``folder``, if any."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    The stages' tables are written to ``work_dir``, by default a new folder beside the
    checkpoints.  A run that is given the folder of a stopped one goes on after its last
    finished stage.
    """
    folder = work_dir or scratch_path(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = _finished(spark, folder, name)
        if not path:
            path = f"{folder}/{name}-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

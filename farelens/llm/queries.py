"""One function of ``(spark, tables_dir)`` per published result over the stored text tables.

Each reads whole tables, applies an operator of this package with its production
settings and returns the documented columns.  A classifier learns from one part of the
labelled rows only; ``held_out`` marks the rest, on which its accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.execution import broadcast_if_small, scratch_path
from farelens.llm import (
    cover_tree,
    decontaminate,
    jaccard_groups,
    language_id,
    outliers,
    packing,
    quality,
    sharding,
    token_store,
    toxicity,
    whitening,
)
from farelens.llm.text_statistics import COUNTS, with_text_counts


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Fold of a document, from its id alone; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language and confidence of every document.

    Columns: doc_id, held_out, lang_pred, score, nats_per_letter, rejected.  Documents of
    fold 2 of 4 are held out from training.
    """
    documents = _table(spark, tables_dir, "documents")
    models = language_id.train(documents.where(_fold(4) != 2))
    scored = language_id.identify(documents.select("doc_id", "text"), models, keep=["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"), "nats_per_letter", F.col("lang_rejected").alias("rejected"),
    )


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Texts of all labelled documents, with their label.

    An id labelled twice counts as 1 if any of its labels is 1.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    return documents.drop(label).join(broadcast_if_small(known), "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, matches.

    ``predicted`` is 1 from a score of 0.7.  Documents of fold 1 of 3 are held out.
    """
    documents = _table(spark, tables_dir, "documents")
    grammar = toxicity.train(labelled_texts(documents, _table(spark, tables_dir, "labels").where(_fold(3) != 1), "toxic"))
    scored = toxicity.score(documents.select("doc_id", "text"), grammar, keep=["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), F.col("toxic_matches").alias("matches"),
    )


def shingle_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 5-word shingles: doc_id, n_shingles, component_id.

    Two documents are linked from a Jaccard similarity of 0.8.
    """
    return jaccard_groups.similar_groups(_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of 10 words or more in every document.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted, comma-joined
    ids of the items found), contaminated, matches.
    """
    found = decontaminate.find_overlap(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    items = F.array_compact(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "matches",
    )


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens, a row per piece.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, loss_tokens.
    """
    pieces = packing.pack_texts(_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), end_id=2)
    return pieces.select(
        F.col("row_key").alias("doc_id"), "start", "length", F.crc32("token_ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset", "loss_tokens",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    ``predicted`` is 1 from a score of 0.3.  Documents of fold 0 of 5 are held out.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    labels = _table(spark, tables_dir, "labels").where(_fold(5) != 0)
    model = quality.train(labelled_texts(documents, labels, "quality"), metadata=["n_chars"])
    scored = quality.score(documents, model, metadata=["n_chars"]).withColumnRenamed("row_key", "doc_id")
    return scored.select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents written to ORC files and read back.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.
    """
    path = scratch_path(spark, "token-files")
    token_store.write_token_files(_table(spark, tables_dir, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=0)
    return token_store.with_checksum(token_store.read_token_files(spark, path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes.

    Columns: doc_id, size, text_crc32, law, shard, slot, grown_shard (null: the shards are
    balanced by bytes, not derived from ids, so more of them means placing all anew).
    """
    placed = sharding.balanced_shards(_table(spark, tables_dir, "documents"))
    return placed.select(
        F.col("row_key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label linked from a cosine of 0.93.

    Columns: vec_id, n_links, component_id, kept (true for one vector of each group).
    """
    linked = cover_tree.similar_vectors(_table(spark, tables_dir, "embeddings"))
    return linked.select(F.col("row_key").alias("vec_id"), "n_links", "component_id", (F.col("row_key") == F.col("component_id")).alias("kept"))


# Spreads that mean nothing for the quality of a text: of the mean word length (logarithm),
# of symbols per word, and of the square roots of repeated lines and words per word.
TEXT_SPREADS = {"word_length": 0.05, "symbol_rate": 0.02, "line_repeats": 0.1, "word_repeats": 0.15}


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents kept by plain rules and by how typical they are of their language and source.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 20 words, or over 30 % of them in repeated runs of eight), kept,
    distance.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    counts = with_text_counts(documents, keep=["doc_id", "lang", "source"]).withColumn(
        "base_failed", (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30))
    n = F.greatest("n_words", F.lit(1))
    rated = counts.withColumns({
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / n), "symbol_rate": F.log1p(F.col("n_symbols") / n),
        "line_repeats": F.sqrt(F.col("n_dup_lines") / n), "word_repeats": F.sqrt(F.col("n_repeat_words") / n),
    })
    marked = outliers.mark_outliers(rated, TEXT_SPREADS, by=["lang", "source"], fit_where=~F.col("base_failed"))
    return marked.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~F.col("outlier")).alias("kept"), "distance")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four whitened components of largest variance of every embedding.

    Columns: vec_id, component, n, deviation, whitened, explained, identity_error.
    """
    rows = whitening.whitened_components(_table(spark, tables_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))

"""Text quality from a factorisation machine over words, structure and metadata.

The model scores each feature and each pair of features; pairs share low-rank factors, so
their sum takes linear time: half of the squared sum less the sum of squares, per factor.
Features are hashed words, ranges of structure statistics (symbols, capitals, digits,
separators, word variety, word and text length) and ranges of numeric metadata columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.execution import materialize

FEATURES = 4096
FACTORS = 4
# Labelled texts that one task takes in each step of the fit.
TASK_ROWS = 4000
STEPS = 10


def _range(name: str, value: Column) -> Column:
    """A share or a count as one of a few ranges, written as a feature name."""
    return F.concat(F.lit(f"<{name}>"), F.floor(F.least(value, F.lit(1.0)) * STEPS).cast("string"))


def _vectors(df: DataFrame, text: str, metadata: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` and the features of each text.

    These are its distinct words and the ranges of its statistics.  Columns that several
    features share are selected first, or Spark computes them anew for each one.
    """
    log = lambda value: F.log1p(F.greatest(value, F.lit(0))) / 20
    body = F.coalesce(F.col(text), F.lit(""))
    ranges = [_range(m, F.coalesce(log(F.col(m).cast("double")), F.lit(1.0))) for m in metadata]
    # No statistic counts small letters or spaces, and little is left to search without them.
    rows = df.select(
        F.struct(*keep).alias("kept"), F.array(*ranges).cast("array<string>").alias("ranges"), F.length(body).alias("n_chars"),
        F.split(F.lower(body), r"\s+").alias("words"), F.regexp_replace(body, "[a-z ]+", "").alias("rest"))
    rows = rows.select("*", F.array_distinct("words").alias("distinct"), F.size("words").alias("n_words"))
    length, n_words = F.greatest("n_chars", F.lit(1)), F.col("n_words")
    count = lambda dropped: F.length(F.regexp_replace("rest", dropped, ""))
    names = F.concat("distinct", F.array(
        _range("symbols", count(r"[\p{L}\p{N}\s]+") / length * 2), _range("capitals", count(r"[^\p{Lu}]+") / length),
        _range("digits", count(r"[^0-9]+") / length * 4),
        # An empty text counts as a separator.
        _range("separators", (length - F.col("n_chars") + count(r"[^|\t]+")) / length * 5),
        _range("variety", F.size("distinct") / n_words), _range("word length", length / n_words / 20),
        _range("length", log(length)),
    ), "ranges")
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="feature_names", outputCol="features")
    return hashed.transform(rows.select("kept", names.alias("feature_names"))).select("kept.*", "features")


def train(df: DataFrame, text: str = "text", label: str = "quality", metadata: Sequence[str] = ()) -> FMClassificationModel | None:
    """Fit the model on texts labelled 1 or 0; None unless both labels occur."""
    rows = df.where(F.col(label).isin(0, 1)).withColumn("label", F.col(label).cast("double"))
    vectors = materialize(_vectors(rows, text, metadata, ["label"]))
    counts = [r["count"] for r in vectors.groupBy("label").count().collect()]
    if len(counts) < 2:
        return None
    vectors = vectors.coalesce(max(8, sum(counts) // TASK_ROWS))
    return FMClassifier(factorSize=FACTORS, maxIter=60, stepSize=0.05, regParam=1e-4, initStd=0.01, seed=5).fit(vectors)


def score(df: DataFrame, model: FMClassificationModel | None, text: str = "text", key: str = "doc_id", metadata: Sequence[str] = ()) -> DataFrame:
    """Columns row_key and quality, the probability of label 1; 0.5 without a model.

    A null or empty text has no words and is judged by its length alone.
    """
    keyed = df.withColumn("row_key", F.col(key))
    if model is None:
        return keyed.select("row_key", F.lit(0.5).alias("quality"))
    scored = model.transform(_vectors(keyed, text, metadata, ["row_key"]))
    return scored.select("row_key", vector_to_array("probability")[1].alias("quality"))

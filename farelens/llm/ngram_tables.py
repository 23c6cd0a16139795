"""Language models of any size as tables, and the look-up of n-grams in them.

The estimates are those of :class:`farelens.llm.language_id.KneserNey`, computed and
joined by Spark, so no machine holds a whole model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.execution import materialize

Levels = list[tuple[DataFrame, DataFrame]]


def _context(ngram: Column) -> Column:
    return F.shiftrightunsigned(ngram, 16)


def _ending(ngram: Column, order: int) -> Column:
    """The last ``order`` letters of an n-gram of four, packed in 16 bits each."""
    return ngram if order == 4 else ngram.bitwiseAND(F.lit((1 << 16 * order) - 1))


def fit(counts: DataFrame, order: int) -> Levels:
    """Tables of each order from 1: (lang, ngram, share) and (lang, context, weight).

    ``counts`` has lang, ngram and n for every n-gram of the highest order.
    """
    levels = []
    for k in range(order, 0, -1):
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = F.when(once > 0, F.least(F.greatest(once / (once + 2 * twice), F.lit(0.1)), F.lit(0.9))).otherwise(0.5)
        discounts = counts.groupBy("lang").agg(discount.alias("discount"))
        seen = counts.join(F.broadcast(discounts), "lang").withColumn("context", _context(F.col("ngram")))
        contexts = materialize(seen.groupBy("lang", "context").agg(
            F.sum("n").alias("total"), (F.first("discount") * F.count("*") / F.sum("n")).alias("weight")))
        shares = seen.join(_small(contexts, k), ["lang", "context"]).select(
            "lang", "ngram", ((F.col("n") - F.col("discount")) / F.col("total")).alias("share"))
        levels.append((materialize(shares), contexts.select("lang", "context", "weight")))
        if k > 1:
            counts = materialize(counts.groupBy("lang", _ending(F.col("ngram"), k - 1).alias("ngram")).agg(F.count("*").alias("n")))
    return levels[::-1]


def _small(contexts: DataFrame, order: int) -> DataFrame:
    """Contexts of at most one letter are few, and each has very many n-grams."""
    return F.broadcast(contexts) if order <= 2 else contexts


def nats(ngrams: DataFrame, levels: Levels) -> DataFrame:
    """Columns ngram, lang and nats of each distinct ``ngram`` in each language of the tables."""
    found = ngrams.select(F.col("ngram").alias("asked")).distinct().crossJoin(F.broadcast(levels[0][1].select("lang").distinct()))
    found = found.withColumn("p", F.lit(1 / 65536))
    for k, (shares, contexts) in enumerate(levels, 1):
        ngram = _ending(F.col("asked"), k)
        p = F.col("p") * F.coalesce("weight", F.lit(1.0)) + F.coalesce("share", F.lit(0.0))
        found = found.withColumn("ngram", ngram).withColumn("context", _context(ngram)).join(
            _small(contexts, k), ["lang", "context"], "left").join(
            F.broadcast(shares) if k == 1 else shares, ["lang", "ngram"], "left").select("asked", "lang", p.alias("p"))
    return found.select(F.col("asked").alias("ngram"), "lang", (-F.log("p")).alias("nats"))

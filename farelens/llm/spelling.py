"""Words that are one edit apart, and the common form each rare spelling stands for.

Comparing all words is out of the question, so letters are first mapped to a few symbols.
Two words one edit apart have reduced forms at most one edit apart.  Each word therefore
generates the one-edit neighbourhood of its reduced form, which is small because the
alphabet is, and meets the words whose reduced form lies in it.  Those are compared letter
by letter.

The vocabulary grows far slower than the texts, and only words are shuffled after it is
counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.execution import materialize

LATIN_WORD = "[A-Za-zÀ-ÿ]+"
_LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Fewer symbols make neighbourhoods smaller but let more unlike words meet.
SYMBOLS = 5


def word_counts(df: DataFrame, text: str = "text", letters: int = 6, at_least: int = 5) -> DataFrame:
    """How often each Latin word occurs in all texts: word, n.

    Words are maximal runs of Latin letters, of which A-Z become a-z.  Those of fewer than
    ``letters`` letters or ``at_least`` occurrences are left out.  A null text has none.
    """
    lower = F.translate(F.col(text), _CAPITALS, _CAPITALS.lower())
    words = df.select(F.explode(F.regexp_extract_all(lower, F.lit(LATIN_WORD), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= at_least)


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words that one inserted, deleted or replaced letter tells apart.

    ``words`` has the columns word (distinct) and n; the result has word, n, near, near_n.

    A neighbourhood holds every reduced form with one symbol deleted or replaced, the form
    itself among them.  Forms with a symbol more are not generated: such a pair meets when
    the longer word's symbol is deleted.
    """
    symbols = "".join(str(ord(letter) % SYMBOLS) for letter in _LETTERS)
    reduced = words.withColumn("reduced", F.translate("word", _LETTERS, symbols))
    form = F.col("reduced")

    def with_symbol(at, symbol):
        return F.concat(F.substring(form, F.lit(1), at - 1), symbol, F.substring(form, at + 1, F.length(form)))

    places = F.sequence(F.lit(1), F.length(form))
    around = F.flatten(F.transform(places, lambda at: F.transform(
        F.array(*[F.lit(s) for s in ("", *map(str, range(SYMBOLS)))]), lambda s: with_symbol(at, s))))
    neighbourhoods = reduced.select("word", "n", F.explode(F.array_distinct(around)).alias("reduced"))
    others = reduced.select("reduced", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = neighbourhoods.join(others, "reduced").where(F.levenshtein("word", "near", 1) == 1)
    # Words of equal length meet from both sides, others only from the longer one.
    longer = F.length("word") > F.length("near")
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.when(longer, F.array(there, back)).otherwise(F.array(there))).alias("pair")).select("pair.*")


def spelling_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """Each word with the common form it is a variant of, if any.

    ``words`` has the columns word (distinct) and n.  Columns: word, form, root, n, n_near,
    form_n.  ``form`` is the most frequent near word (the first in code-point order among
    equals) if it occurs at least ``times`` as often, else NULL; ``root`` is where the chain
    of forms ends, the word itself without one.  ``n_near`` counts the near words.
    """
    words = materialize(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best")
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = F.col("best.less") <= -F.col("n") * times
    rows = materialize(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    ))
    # Forms grow along a chain by a factor each time, so chains are short; every round
    # doubles how far a word sees.
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left"))
        moved = roots.where("further IS NOT NULL").limit(1).count()
        roots = roots.select("word", F.coalesce("further", "root").alias("root"))
        if not moved:
            break
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

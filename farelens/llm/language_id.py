"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney model over the letters of words (order 4,
lower case, word ends included).  Its n-grams are stored as sorted arrays of 64-bit keys
that pack four 16-bit letter codes.  A text gets the language whose model needs the
fewest nats per letter.  Each language also has a ceiling, taken from texts it was
trained on; a text above the ceiling of its best language reads like none of them and is
marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.execution import materialize
from farelens.llm import ngram_tables
from farelens.llm.arrowmap import release_memory, with_batch_columns
from farelens.llm.wordhash import groups

ORDER = 4
UNDETERMINED = "und"
# A language with at most this many n-grams of the highest order has a broadcast model of
# at most 40 MB.  The models of larger ones stay in tables, in which n-grams are looked up.
MAX_NGRAMS = 1 << 20
# A text may need this many times the excess over the median that 99 % of the labelled
# texts of its language stay below.
CEILING_SLACK = 4.0
LEAST_SLACK_NATS = 1.0
# Letters after which the length of a text no longer widens its ceiling.
STEADY_LETTERS = 400


# Texts are taken in blocks of about this many bytes, which bounds the working arrays
# (about 70 bytes for each byte of text).
BLOCK_BYTES = 1 << 19


@cache
def _letter_codes() -> np.ndarray:
    """Lower-case 16-bit code of each letter by code point; 0 for everything else."""
    codes = np.zeros(0x110000, dtype=np.uint64)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            lower = letter.lower()
            codes[point] = (ord(lower[0]) & 0xFFFF) or 1
    return codes


def letter_ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed n-grams of all words, the first position of each text, and its letters.

    An n-gram ends at each letter and at each word end; what stands before its word
    counts as zero, so n-grams never reach across words or texts.
    """
    joined = "\n".join(["", *(t or "" for t in texts), ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = _letter_codes()[points]
    kept = codes != 0
    kept[1:] |= codes[:-1] != 0
    places = np.flatnonzero(kept)
    ends = np.cumsum([1, *(len(t or "") + 1 for t in texts)])
    bounds = np.searchsorted(places, ends)
    code = codes[places]
    key, in_word = code.copy(), np.ones(len(code), dtype=bool)
    for k in range(1, ORDER):
        before = np.zeros_like(code)
        before[k:] = code[:-k]
        in_word &= before != 0
        key |= np.where(in_word, before, np.uint64(0)) << np.uint64(16 * k)
    letters = np.concatenate([[0], np.cumsum(code != 0)])
    return key, bounds, letters[bounds[1:]] - letters[bounds[:-1]]


def count_ngrams(df: DataFrame, text: str, language: str) -> DataFrame:
    """Occurrences of every n-gram in each language: columns lang, ngram, n."""

    def run(batches):
        merged: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            names = np.asarray(batch.column(language).to_pylist(), dtype=object)
            for first, part in groups(batch.column(text), BLOCK_BYTES):
                texts, own = part.to_pylist(), names[first : first + len(part)]
                for name in set(own):
                    keys = letter_ngrams([t for t, l in zip(texts, own) if l == name])[0]
                    found, n = np.unique(keys, return_counts=True)
                    if name in merged:
                        known, before = merged[name]
                        found, where = np.unique(np.concatenate([known, found]), return_inverse=True)
                        n = np.bincount(where, weights=np.concatenate([before, n])).astype(np.int64)
                    merged[name] = found, n
        for name, (found, n) in merged.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))],
                names=["lang", "ngram", "n"],
            )
        merged.clear()
        release_memory()

    rows = df.select(F.col(text), F.col(language)).where(F.col(text).isNotNull() & F.col(language).isNotNull())
    return rows.mapInArrow(run, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


@dataclass
class KneserNey:
    """One language's model: for each order, sorted n-gram keys with their discounted
    share, and sorted context keys with the weight that passes to the shorter n-gram."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray) -> KneserNey:
        """Shorter n-grams count the distinct letters seen before them, not their occurrences."""
        levels = []
        for order in range(ORDER, 0, -1):
            once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
            discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
            contexts, at, followers = np.unique(keys >> np.uint64(16), return_inverse=True, return_counts=True)
            totals = np.bincount(at, weights=counts)
            share = (counts - discount) / totals[at]
            levels.append((keys, share.astype(np.float32), contexts, (discount * followers / totals).astype(np.float32)))
            shorter = keys & np.uint64((1 << 16 * (order - 1)) - 1)
            keys, counts = np.unique(shorter, return_counts=True)
        return cls(levels[::-1])

    def nats(self, ngrams: np.ndarray) -> np.ndarray:
        """Negative log probability of the last letter of each n-gram after the others."""
        p = np.full(len(ngrams), 1 / 65536)
        for order, (keys, share, contexts, weight) in enumerate(self.levels, 1):
            part = ngrams & np.uint64((1 << 16 * order) - 1)
            before = part >> np.uint64(16)
            at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            p *= np.where(contexts[at] == before, weight[at], 1.0)
            at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
            p += np.where(keys[at] == part, share[at], 0.0)
        return -np.log(p)


@dataclass
class LookedUp:
    """What one language's model in tables says about some n-grams, sorted by key."""

    keys: np.ndarray
    cost: np.ndarray

    def nats(self, ngrams: np.ndarray) -> np.ndarray:
        return self.cost[np.searchsorted(self.keys, ngrams)]


def _ceiling_excess(letters):
    """Short texts stray further from the mean: allowance in nats per letter."""
    return 4.0 / np.sqrt(np.clip(letters, 1, STEADY_LETTERS))


@dataclass
class LanguageModels:
    """Models of all learned languages, and the nats per letter each one accepts.

    The languages in ``large`` have their models in ``tables``.
    """

    models: dict[str, KneserNey | LookedUp]
    ceilings: dict[str, float]
    large: list[str] = field(default_factory=list)
    tables: ngram_tables.Levels = field(default_factory=list)

    @property
    def languages(self) -> list[str]:
        return sorted([*self.models, *self.large])

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """Language, confidence, nats per letter and rejection of each text."""
        names = sorted(self.models)
        best, sure, cost, out = [], [], [], []
        for _, part in groups(texts, BLOCK_BYTES):
            ngrams, bounds, letters = letter_ngrams(part.to_pylist())
            n = np.diff(bounds)
            usable = (letters > 0) & bool(names)
            if not usable.any():
                nats, first = np.zeros((1, len(n))), np.zeros(len(n), np.int64)
            else:
                distinct = np.unique(ngrams)
                at = np.searchsorted(distinct, ngrams)
                heads = bounds[:-1][n > 0]
                nats = np.zeros((len(names), len(n)))
                for row, name in zip(nats, names):
                    row[n > 0] = np.add.reduceat(self.models[name].nats(distinct)[at], heads)
                first = nats.argmin(axis=0)
            lowest = nats.min(axis=0)
            mean = lowest / np.maximum(n, 1)
            top = np.array([self.ceilings.get(x, np.inf) for x in names] or [np.inf])
            best += [names[k] if u else UNDETERMINED for k, u in zip(first, usable)]
            sure.append(np.where(usable, 1 / np.exp(np.minimum(lowest - nats, 0)).sum(axis=0), 0.0))
            cost.append(np.where(usable, mean, np.nan))
            out.append(~usable | (mean > top[first] + _ceiling_excess(letters)))
        return [
            pa.array(best, pa.string()), pa.array(np.concatenate([[], *sure])),
            pa.array(np.concatenate([[], *cost]), from_pandas=True), pa.array(np.concatenate([np.zeros(0, bool), *out])),
        ]


def train(df: DataFrame, text: str = "text", language: str = "lang", max_ngrams: int = MAX_NGRAMS) -> LanguageModels:
    """Fit one model per distinct non-null ``language`` over all texts of ``df``.

    All n-grams of every row count, and the rejection ceilings come from every row too.
    Languages with more than ``max_ngrams`` n-grams are fitted in tables; only the others
    reach the driver.  Without labelled texts there are no models, and every text is
    undetermined and rejected.
    """
    counts = count_ngrams(df, text, language).transform(materialize)
    kinds = {r["lang"]: r["count"] for r in counts.groupBy("lang").count().collect()}
    if not kinds:
        return LanguageModels({}, {})
    large = sorted(name for name, n in kinds.items() if n > max_ngrams)
    small = counts.where(~F.col("lang").isin(large)).toArrow()
    names = np.asarray(small["lang"].to_pylist(), dtype=object)
    keys, n = small["ngram"].to_numpy().view(np.uint64), small["n"].to_numpy()
    models = LanguageModels({}, {}, large, ngram_tables.fit(counts.where(F.col("lang").isin(large)), ORDER) if large else [])
    for name in kinds.keys() - set(large):
        own = np.flatnonzero(names == name)
        own = own[np.argsort(keys[own])]
        models.models[name] = KneserNey.fit(keys[own], n[own])
    models.ceilings = _ceilings(df, text, language, models)
    return models


def _ceilings(df: DataFrame, text: str, language: str, models: LanguageModels) -> dict[str, float]:
    """Accepted nats per letter of each language, from all labelled texts recognised as theirs.

    A language without such a text gets the highest ceiling of the others.
    """
    labelled = df.select(F.col(text).alias("text"), F.col(language).alias("label")).where("label IS NOT NULL")
    scored = identify(labelled, models, "text", keep=["label"])
    excess = F.col("nats_per_letter")
    found = scored.where("label = lang_pred").groupBy("label").agg(
        F.percentile_approx(excess, 0.5, 1000).alias("middle"), F.percentile_approx(excess, 0.99, 1000).alias("high"))
    ceilings = {
        r["label"]: r["middle"] + max(LEAST_SLACK_NATS, CEILING_SLACK * (r["high"] - r["middle"]))
        for r in found.collect()
    }
    return dict.fromkeys(models.languages, max(ceilings.values(), default=np.inf)) | ceilings


def identify(df: DataFrame, models: LanguageModels, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append lang_pred, lang_score, nats_per_letter and lang_rejected to every row.

    A text without letters (null, empty, digits only) is ``und`` with score 0 and counts
    as rejected.  On equal cost the alphabetically first language wins.  ``keep`` names
    the columns to carry along; columns of ``df`` named like a result are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(LanguageModels(models.models, models.ceilings))
    fields = [
        T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
        T.StructField("nats_per_letter", T.DoubleType()), T.StructField("lang_rejected", T.BooleanType()),
    ]
    if models.large:
        return _identify_from_tables(df, models, shared, text, fields, keep)
    return with_batch_columns(df, lambda: lambda batch: shared.value.score(batch.column(text)), fields, keep)


def _identify_from_tables(df: DataFrame, models: LanguageModels, shared: Broadcast, text: str,
                          fields: list[T.StructField], keep: list[str] | None) -> DataFrame:
    """Look up the distinct n-grams of each block of texts, then score the block with them."""
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if f.name.lower() not in new and (keep is None or f.name in keep)]
    body = df.select(F.struct(*[F.col(f.name) for f in kept]).alias("row"), F.col(text).alias("text"))

    def blocks():
        number = count(TaskContext.get().partitionId() << 33)

        def step(batch: pa.RecordBatch):
            block, ngrams = [], []
            for _, part in groups(batch.column("text")):
                block += [next(number)] * len(part)
                ngrams += [np.unique(letter_ngrams(part.to_pylist())[0]).view(np.int64), *[None] * (len(part) - 1)]
            return [pa.array(block, pa.int64()), pa.array(ngrams, pa.list_(pa.int64()))]

        return step

    rows = materialize(with_batch_columns(body, blocks, [
        T.StructField("block", T.LongType()), T.StructField("ngrams", T.ArrayType(T.LongType()))]))
    asked = rows.select(F.col("block").alias("asking"), F.explode("ngrams").alias("ngram"))
    answers = asked.join(ngram_tables.nats(asked, models.tables), "ngram")
    large, names = models.large, ["row", *(f.name for f in fields)]

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        known = dict(shared.value.models)
        for name in large:
            own = found.filter(pc.equal(found["lang"], name))
            keys = own["ngram"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            known[name] = LookedUp(keys[order], own["nats"].to_numpy()[order])
        scores = LanguageModels(known, shared.value.ceilings).score(pa.concat_arrays(texts["text"].chunks))
        return pa.Table.from_arrays([texts["row"], *scores], names=names)

    schema = T.StructType([T.StructField("row", T.StructType(kept)), *fields])
    scored = rows.drop("ngrams").groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(score, schema)
    return scored.select("row.*", *(f.name for f in fields))

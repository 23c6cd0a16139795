"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers read the words of a text: insults, threats, targets (who is addressed,
before or after the threat), negation and reported speech.  Composed, they emit one match per insult or
threat, marked with what surrounds it in its clause, so "you are a X", "not a X" and
"she said: X" weigh differently.  Insult stems and the weight of each kind of match are
learned from labelled texts; every weight is the share of toxic texts among those that
show it.  The score of a text is the probability that at least one match is real.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.execution import materialize, scratch_path
from farelens.llm.arrowmap import release_memory, with_batch_columns

# Closed word classes of the grammar in English, German, French and Spanish.
TARGETS = "you your youre u they them these those he she du ihr tu toi ils elles ellos ellas tú ustedes vosotros"
# Targets that German, French and Spanish put before the verb of a threat ("ich werde dich
# umbringen").  Those that can also be its subject count only directly before it.
OBJECTS = "dich dir euch te os"
SUBJECTS_OR_OBJECTS = "sie vous"
NEGATIONS = "not no never isnt arent dont nobody nicht kein keine keinen nie ne pas jamais aucun aucune nunca ningún ninguna tampoco"
REPORTS = "said says say called calls quoted quote wrote reported sagte sagt nannte schrieb dit disait écrit appelle dijo dice llamó escribió"
THREATS = "kill hurt beat shoot stab burn destroy strangle töten umbringen schlagen verbrennen tuer frapper brûler poignarder matar golpear quemar apuñalar"
# Spanish also writes verb and target as one word.
AIMED_THREATS = " ".join(verb + target for verb in ("matar", "golpear", "quemar", "apuñalar") for target in ("te", "os"))

SYMBOLS = range(10)
WORD, BREAK, INSULT, THREAT, TARGET, NEGATION, REPORT, OBJECT, SUBJECT_OR_OBJECT, AIMED_THREAT = SYMBOLS
ANY_TARGET = (TARGET, OBJECT, SUBJECT_OR_OBJECT)
# How many words a negation, a target or a threat reaches.
NEGATION_REACH, TARGET_REACH, THREAT_REACH = 3, 5, 3
# State of the transducers before the first word.
START = (0, 0, 0, 0, 0)
STEM_LENGTHS = (4, 5, 6, 8, 64)
# The chance that any of the examined stems passes for an insult by accident.
STEM_ERROR = 0.01
# An insult stem shows in at least this many toxic texts and in few others.
LEAST_TEXTS, LEAST_SHARE = 4, 0.9
# Toxic share assumed for each kind of match before any labelled text is seen, and how
# many labelled texts that assumption counts for.
PRIOR = {"insult": 0.9, "insult targeted": 0.95, "insult negated": 0.4, "insult reported": 0.5, "threat": 0.7, "threat negated": 0.2, "threat reported": 0.3}
PRIOR_TEXTS = 10

_TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")


def _reach(reaches: dict[int, int]):
    """Transducer that is on for so many words after each trigger, up to the clause end."""
    return lambda state, symbol: 0 if symbol == BREAK else max(reaches.get(symbol, 0), state - 1)


def compose() -> dict[tuple[tuple[int, ...], int], tuple[tuple[int, ...], str]]:
    """The transition table of all transducers together: (state, symbol) to (state, match)."""
    parts = (
        _reach({NEGATION: NEGATION_REACH}),
        lambda on, symbol: int(symbol != BREAK and (on or symbol == REPORT)),  # to the clause end
        _reach(dict.fromkeys(ANY_TARGET, TARGET_REACH)),
        _reach({THREAT: THREAT_REACH}),
        _reach({OBJECT: TARGET_REACH, SUBJECT_OR_OBJECT: 1}),
    )
    table, todo = {}, [START]
    while todo:
        state = todo.pop()
        if (state, WORD) in table:
            continue
        for symbol in SYMBOLS:
            after = tuple(step(s, symbol) for step, s in zip(parts, state))
            threat = symbol == AIMED_THREAT or symbol in ANY_TARGET and state[3] or symbol == THREAT and state[4]
            kind = "insult" if symbol == INSULT else "threat" if threat else ""
            if kind:
                kind += " negated" if state[0] else " reported" if state[1] else " targeted" if state[2] and kind == "insult" else ""
            table[state, symbol] = after, kind
            todo.append(after)
    return table


@dataclass
class Grammar:
    """Insult stems with their toxic share, the share of each kind of match, and the rest's."""

    stems: dict[str, float]
    kinds: dict[str, float] = field(default_factory=lambda: dict(PRIOR))
    unmatched: float = 0.05

    def __post_init__(self):
        self._table = compose()
        classes = {
            TARGET: TARGETS, OBJECT: OBJECTS, SUBJECT_OR_OBJECT: SUBJECTS_OR_OBJECTS, NEGATION: NEGATIONS, REPORT: REPORTS,
            THREAT: THREATS, AIMED_THREAT: AIMED_THREATS,
        }
        self._closed = {w: s for s, words in classes.items() for w in words.split()}
        self._closed |= dict.fromkeys(".!?;\n", BREAK)
        self._symbols: dict[str, int] = {}

    def _stem(self, word: str) -> str | None:
        return max((s for n in STEM_LENGTHS if (s := word[:n]) in self.stems), key=self.stems.get, default=None)

    def matches(self, text: str | None) -> dict[str, float]:
        """Kinds of match in the text, each with the chance that none of its insults is real."""
        words = _TOKEN.findall((text or "").lower())
        if len(self._symbols) > 1 << 20:
            self._symbols.clear()
        known = self._symbols
        for word in set(words).difference(known):
            known[word] = self._closed.get(word) or (INSULT if self._stem(word) else WORD)
        symbols = [known[w] for w in words]
        found: dict[tuple[str, str], float] = {}
        if INSULT in symbols or THREAT in symbols or AIMED_THREAT in symbols:
            state = START
            for word, symbol in zip(words, symbols):
                state, kind = self._table[state, symbol]
                if kind:
                    stem = self._stem(word) if symbol == INSULT else word
                    found[kind, stem] = self.stems.get(stem, 1.0)
        out: dict[str, float] = {}
        for (kind, _), share in found.items():
            out[kind] = out.get(kind, 1.0) * (1 - share)
        return out

    def score(self, text: str | None) -> tuple[float, list[str]]:
        found = self.matches(text)
        clean = 1 - self.unmatched
        for kind, none_real in found.items():
            clean *= 1 - self.kinds[kind] * (1 - none_real)
        return 1 - clean, sorted(found)


def train(df: DataFrame, text: str = "text", label: str = "toxic") -> Grammar:
    """Learn insult stems and weights from texts labelled 1 (toxic) or 0.

    A stem is the start of a word, or a whole one.  It counts as an insult if its share of
    toxic texts is too high for chance, given how many stems are examined.  Near copies
    would all show the same words, so only one text of each family, recognised by the
    lowest hash of its word pairs, is counted.  Without labelled texts only threats are found.
    """
    letters = lambda column: F.split(F.lower(column), r"[^\p{L}]+")
    line = letters(text)
    neighbours = F.zip_with(line, F.slice(line, F.lit(2), F.size(line)), lambda a, b: F.xxhash64(a, b))
    rows = df.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"), F.array_min(neighbours).alias("family"))
    # The texts are many, and Parquet files take less room than a checkpoint.
    path = scratch_path(df.sparkSession, "labelled-texts")
    rows.dropDuplicates(["family", "toxic"]).select("text", "toxic").write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    total = rows.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not total["toxic"] or total["toxic"] == total["n"]:
        return Grammar({})
    words = F.array_distinct(F.filter(letters("text"), lambda w: F.length(w) >= 4))
    prefixes = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*[F.substring(w, 1, n) for n in STEM_LENGTHS]))))
    stems = materialize(rows.select("toxic", F.explode(prefixes).alias("stem")).groupBy("stem").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= LEAST_TEXTS))
    rate = total["toxic"] / total["n"]
    # A stem's toxic texts exceed chance if n * KL(share, rate) exceeds the log of the error allowed.
    share = F.col("toxic") / F.col("n")
    evidence = F.col("toxic") * F.log(share / rate) + F.when(share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    insults = stems.where((share > LEAST_SHARE) & (evidence > math.log(max(1, stems.count()) / STEM_ERROR)))
    return _weigh(rows, Grammar(_purest({r["stem"]: (r["n"], r["toxic"]) for r in insults.collect()}, rate)))


def _purest(counts: dict[str, tuple[int, int]], rate: float) -> dict[str, float]:
    """Toxic share of each stem, without those that a longer stem explains.

    If nearly all toxic texts of a stem show one longer stem ("lose" and "loser"), the
    shorter one only adds clean words that happen to start alike.
    """
    explained = {
        word[:n] for word, (texts, toxic) in counts.items() for n in STEM_LENGTHS
        if n < len(word) and (short := counts.get(word[:n])) and toxic > 0.8 * short[1] and texts - toxic < short[0] - short[1]
    }
    return {s: (toxic + rate) / (n + 1) for s, (n, toxic) in counts.items() if s not in explained}


def _weigh(rows: DataFrame, grammar: Grammar) -> Grammar:
    """Set the weight of each kind of match from the labelled texts that show it."""

    def run(batches):
        for batch in batches:
            kinds, toxic = [], []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                for kind in grammar.matches(text) or [""]:
                    kinds.append(kind)
                    toxic.append(label)
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(toxic, pa.int32())], names=["kind", "toxic"])
        release_memory()

    counts = rows.select("text", "toxic").mapInArrow(run, "kind string, toxic int").groupBy("kind").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    found = {r["kind"]: r for r in counts.collect()}
    kinds = {
        kind: ((found[kind]["toxic"] if kind in found else 0) + PRIOR_TEXTS * prior) / ((found[kind]["n"] if kind in found else 0) + PRIOR_TEXTS)
        for kind, prior in PRIOR.items()
    }
    rest = found.get("")
    return Grammar(grammar.stems, kinds, (rest["toxic"] + 1) / (rest["n"] + 20) if rest else 0.05)


def score(df: DataFrame, grammar: Grammar, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append toxicity (0 to 1) and toxic_matches (kinds of match found) to every row.

    A null or empty text has no match and gets the toxic share of texts without one.
    Columns of ``df`` named like a result are replaced; ``keep`` names those to carry along.
    """
    def step(batch: pa.RecordBatch):
        scores = [grammar.score(t) for t in batch.column(text).to_pylist()]
        return [pa.array([s for s, _ in scores], pa.float64()), pa.array([m for _, m in scores], pa.list_(pa.string()))]

    fields = [T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_matches", T.ArrayType(T.StringType()))]
    return with_batch_columns(df, lambda: step, fields, keep)

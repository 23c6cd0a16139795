"""Plain counts over whole texts: words, their letters, symbols and repetitions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farelens.llm.arrowmap import with_batch_columns
from farelens.llm.wordhash import EXACT_CODES, SPACE_SEPARATED, groups, mix, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 8
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTER_START = (np.arange(256) & 0xC0) != 0x80
_WHITE = " \t\n\x0b\x0c\r"


def _per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set between each two ends."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    return len(lines) - len(set(lines))


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The counts of :data:`COUNTS` for each text of an Arrow array; a null text has 0."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    ends = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(texts), np.int64))])
    hashes, bounds = word_hashes(texts, SPACE_SEPARATED, EXACT_CODES)
    n_words = np.diff(bounds)
    repeated = np.zeros(len(hashes), dtype=bool)
    if len(hashes) >= WINDOW:
        text = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
        starts = np.flatnonzero(text[WINDOW - 1 :] == text[: len(text) - WINDOW + 1])
        window = text[starts] + np.uint64(1)
        for k in range(WINDOW):
            window = mix(window + hashes[starts + k])
        order = np.argsort(window, kind="stable")
        same = window[order][1:] == window[order][:-1]
        twice = np.zeros(len(starts), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        change = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(change, starts[twice], 1)
        np.add.at(change, starts[twice] + WINDOW, -1)
        repeated = np.cumsum(change)[:-1] > 0
    return [
        n_words, _per_text((SPACE_SEPARATED & _LETTER_START)[data], ends), _per_text(SYMBOL[data], ends),
        np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64), _per_text(repeated, bounds),
    ]


def with_text_counts(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts of :data:`COUNTS` to each row.

    Words are separated by white space; ``word_chars`` are the characters in them.
    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words that lie in a run of eight found twice or more in the text.
    """
    def step():
        def run(batch):
            parts = [text_counts(some) for _, some in groups(batch.column(text))] or [[np.zeros(0, np.int64)] * len(COUNTS)]
            return [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)]
        return run

    wanted = df.select(*dict.fromkeys([*(df.columns if keep is None else keep), text]))
    return with_batch_columns(wanted, step, [T.StructField(c, T.LongType()) for c in COUNTS], keep=keep)

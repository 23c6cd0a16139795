"""Verbatim overlap of documents with benchmark items, found with word suffix arrays.

Each task sorts the suffixes of the documents it holds into a suffix array and looks up
every suffix of every benchmark item in it by binary search.  Only document suffixes
that begin like some item are sorted, since no search can end at another one.  A match of
``window`` words or more counts; neighbouring matches join into the longest verbatim one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.arrowmap import with_batch_columns
from farelens.llm.wordhash import ALPHANUMERIC, groups, mix, word_hashes

WINDOW = 10
# Benchmark texts are sent to the tasks in blocks of about this size, used one at a time.
BLOCK_BYTES = 32 << 20


class ItemSuffixes:
    """The suffixes of a block of benchmark items, cut to the window and sorted."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], window: int):
        hashes, bounds = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.item_ids, self.window = item_ids, window
        self.words = np.unique(hashes)
        numbers = (np.searchsorted(self.words, hashes) + 1).astype(np.uint32)
        items, starts, needs = [], [], []
        for item, (first, last) in enumerate(zip(bounds[:-1], bounds[1:])):
            need = min(window, last - first)
            if need:
                at = np.arange(last - first - need + 1)
                items.append(np.full(len(at), item))
                starts.append(at)
                needs.append(np.full(len(at), need))
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        self.item, self.start, self.need = join(items), join(starts), join(needs)
        # A shorter item matches whatever follows it: all words from none to the last possible.
        at = (bounds[self.item] + self.start)[:, None] + np.arange(window)
        rows = np.concatenate([numbers, np.zeros(window, np.uint32)])[at]
        beyond = np.arange(window) >= self.need[:, None]
        self.low = suffix_keys(np.where(beyond, 0, rows))
        self.high = suffix_keys(np.where(beyond, 0xFFFFFFFF, rows))
        self.depth = int(min(3, self.need.min(initial=window)))
        self.begins = begin_keys(rows[:, : self.depth].T)
        self.known = np.unique(self.begins)

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """All matches in some documents: item, start in the item, first word, length."""
        numbers = np.searchsorted(self.words, hashes)
        numbers = np.where(self.words[np.minimum(numbers, len(self.words) - 1)] == hashes, numbers + 1, 0) if len(self.words) else numbers * 0
        # One number 0 after each document keeps matches from running into the next one.
        own = np.arange(len(hashes)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        line = np.zeros(len(hashes) + len(bounds) - 1 + self.window, dtype=np.uint32)
        line[own] = numbers
        n = len(line) - self.window
        begins = begin_keys([line[k : k + n] for k in range(self.depth)])
        places = np.flatnonzero((line[:n] > 0) & _among(begins, self.known))
        suffixes = suffix_keys(line[places[:, None] + np.arange(self.window)])
        order = np.argsort(suffixes, kind="stable")
        places, suffixes = places[order], suffixes[order]
        asked = np.flatnonzero(_among(self.begins, np.unique(begins[places])))
        first = np.searchsorted(suffixes, self.low[asked], side="left")
        found = np.searchsorted(suffixes, self.high[asked], side="right") - first
        which = np.repeat(asked, found)
        within = np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found)
        place = places[np.repeat(first, found) + within]
        return self.item[which], self.start[which], np.searchsorted(own, place), self.need[which]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def begin_keys(columns) -> np.ndarray:
    total = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        total = mix(total + column.astype(np.uint64))
    return total


def suffix_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the order of the numbers."""
    rows = np.ascontiguousarray(rows, dtype=">u4")
    return rows.view(f"S{rows.shape[1] * 4}").reshape(-1)


def longest_matches(item, start, place, need) -> list[tuple[int, int, int]]:
    """Join overlapping matches of one item into (item, first word, length), in order."""
    order = np.lexsort((place, place - start, item))
    item, lag, place, need = item[order], (place - start)[order], place[order], need[order]
    new = np.ones(len(item), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(item)) - 1 if len(first) else first
    return list(zip(item[first].tolist(), place[first].tolist(), (place[last] + need[last] - place[first]).tolist()))


def benchmark_blocks(benchmark: DataFrame, text: str, item: str, window: int, limit: int) -> list:
    """Broadcast the items in blocks, so that no process holds more than a few at a time."""
    context, blocks, ids, texts, size = benchmark.sparkSession.sparkContext, [], [], [], 0
    for row in benchmark.select(F.col(item).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= limit:
            blocks.append(context.broadcast(ItemSuffixes(ids, texts, window)))
            ids, texts, size = [], [], 0
    return [*blocks, *([context.broadcast(ItemSuffixes(ids, texts, window))] if ids else [])]


def find_overlap(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """Append n_words, n_hit (words inside a match) and matches to every document.

    ``matches`` lists item_id, start (words before it) and length of each longest verbatim
    match.  Words are runs of letters, digits and characters outside ASCII; A-Z count as
    a-z.  An item shorter than the window must occur whole.  Null and empty texts have no
    words; an item without an id still marks words and is listed with a null id.
    """
    blocks = benchmark_blocks(benchmark, item_text, item, window, BLOCK_BYTES)

    def step(batch: pa.RecordBatch):
        n_words, n_hit, matches = [], [], []
        for _, part in groups(batch.column(text), 1 << 23):
            pieces = [word_hashes(p, ALPHANUMERIC) for _, p in groups(part)]
            hashes = np.concatenate([h for h, _ in pieces])
            sizes = np.concatenate([np.diff(b) for _, b in pieces])
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            found: list[list] = [[] for _ in range(len(part))]
            change = np.zeros(len(hashes) + 1, dtype=np.int64)
            for block in blocks:
                items = block.value
                hits = items.find(hashes, bounds)
                np.add.at(change, hits[2], 1)
                np.add.at(change, hits[2] + hits[3], -1)
                for which, place, length in longest_matches(*hits):
                    doc = int(np.searchsorted(bounds, place, side="right")) - 1
                    found[doc].append({"item_id": items.item_ids[which], "start": place - int(bounds[doc]), "length": length})
            covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
            n_words.append(sizes)
            n_hit.append(covered[bounds[1:]] - covered[bounds[:-1]])
            matches += found
        whole = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64))
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
        return [whole(n_words), whole(n_hit), pa.array(matches, kind)]

    match = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType())])
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("matches", T.ArrayType(match))]
    return with_batch_columns(df, lambda: step, fields, keep)

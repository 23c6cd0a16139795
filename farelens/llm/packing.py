"""Packing of tokenized examples into training sequences under several limits at once.

Each task fills one sequence at a time from a pool of waiting examples.  It takes the
example whose demand (tokens, segments, loss-bearing tokens) has the largest dot product
with what the sequence has left, so that long and short examples balance.  When no
waiting example fits whole, one is cut at the exact end of the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from farelens.llm.arrowmap import release_memory
from farelens.llm.subword import encoder
from farelens.llm.wordhash import groups

PIECES = "row_key {key}, start long, length long, token_ids binary, example_tokens long, sequence_id long, offset long, loss_tokens long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and how many examples at least wait to be chosen from."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096
    pool: int = 256


@dataclass
class Piece:
    """A run of an example's tokens and its place in a sequence."""

    example: int
    start: int
    length: int
    sequence: int
    offset: int
    loss: int


def pack(examples: Iterator[tuple[int, int, int]], limits: Limits) -> Iterator[Piece]:
    """Place examples (number, tokens, loss-bearing tokens at their end) into sequences.

    The last examples, and those so short that the limit of segments holds, go into
    sequences whose lengths are powers of two, which training batches take as they are, so
    that they need no padding either.  Every example has a token or more.
    """
    # Waiting examples: number, start, tokens left, loss-bearing tokens left.
    pool = np.zeros((0, 4), dtype=np.int64)
    whole = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
    examples, sequence, more = iter(examples), 0, True
    while True:
        waiting = [pool]
        size, held = len(pool), int(pool[:, 2].sum())
        while more and (size < limits.pool or held < limits.tokens):
            example = next(examples, None)
            if more := example is not None:
                waiting.append(np.array([[example[0], 0, example[1], example[2]]]))
                size, held = size + 1, held + example[1]
        pool = np.concatenate(waiting)
        if not held:
            return
        # Very short examples reach the limit of segments before they fill a sequence.
        most = int(np.sort(pool[:, 2])[-limits.segments :].sum())
        room = limits.tokens if most >= limits.tokens else 1 << most.bit_length() - 1
        left, offset = np.array([room, limits.segments, limits.loss_tokens]), 0
        done = np.zeros(len(pool), dtype=bool)
        while left[0] and left[1] and not done.all():
            demand = np.column_stack([pool[:, 2], np.ones(len(pool), np.int64), pool[:, 3]])
            fits = ~done & (demand <= left).all(axis=1)
            # The last segment takes what fills the sequence best, cut if need be.
            if fits.any() and left[1] > 1:
                at = int(np.argmax(np.where(fits, (demand / whole) @ (left / whole), -1.0)))
                length = int(pool[at, 2])
            else:
                # Tokens before the loss-bearing part are free of that limit.
                able = np.minimum(pool[:, 2], np.minimum(left[0], pool[:, 2] - pool[:, 3] + left[2]))
                at = int(np.argmax(np.where(done, -1, able)))
                length = int(able[at])
                if not length:
                    break
            number, start, tokens, loss = pool[at].tolist()
            borne = max(0, length - (tokens - loss))
            yield Piece(number, start, length, sequence, offset, borne)
            pool[at, 1:] = start + length, tokens - length, loss - borne
            done[at] = pool[at, 2] == 0
            left -= [length, 1, borne]
            offset += length
        pool = pool[~done]
        sequence += 1


def pack_texts(df: DataFrame, tokenizer_path: str, end_id: int, limits: Limits = Limits(),
               key: str = "doc_id", text: str = "text", loss_from: str | None = None) -> DataFrame:
    """Tokenize every text, append ``end_id`` and pack the ids into sequences.

    One row per piece: row_key, start (ids of its text before it), length, token_ids
    (little-endian unsigned 32-bit), example_tokens, sequence_id, offset and loss_tokens.
    Each id lies in exactly one piece, and offsets have no gaps.  A null or empty text is
    the end id alone; a null key is kept.  ``loss_from`` may name a column with the number
    of leading ids that bear no loss (a prompt); without it, or where it is null, all do.
    Every task packs the rows it reads, so texts are never shuffled, and a task that runs
    again gives the same sequences.
    """
    columns = [key, text, *([loss_from] if loss_from else [])]
    kind = df.schema[key].dataType.simpleString()

    def run(batches):
        encode, part = encoder(tokenizer_path), TaskContext.get().partitionId()
        waiting: dict[int, tuple] = {}

        def examples():
            number = 0
            for batch in batches:
                keys = batch.column(0).to_pylist()
                free = batch.column(2).to_pylist() if loss_from else [0] * len(keys)
                for first, texts in groups(batch.column(1)):
                    ids, starts = encode.encode(texts.to_pylist(), end_id)
                    for k, (a, b) in enumerate(zip(starts[:-1], starts[1:]), first):
                        waiting[number] = keys[k], ids[a:b]
                        yield number, int(b - a), max(0, int(b - a) - (free[k] or 0))
                        number += 1

        rows = []
        for p in pack(examples(), limits):
            name, ids = waiting[p.example]
            if p.start + p.length == len(ids):
                del waiting[p.example]
            rows.append((name, p.start, p.length, ids[p.start : p.start + p.length].astype("<u4").tobytes(), len(ids),
                         (part << 40) + p.sequence, p.offset, p.loss))
            if len(rows) == 4096:
                yield _batch(rows, batch_kind)
                rows = []
        if rows:
            yield _batch(rows, batch_kind)
        # The process may go on with other work; what the next task needs is soon learned.
        encode.forget()
        release_memory()

    batch_kind = to_arrow_type(df.schema[key].dataType)
    return df.select(*columns).mapInArrow(run, PIECES.format(key=kind))


def _batch(rows: list[tuple], key_kind: pa.DataType) -> pa.RecordBatch:
    names = ["row_key", "start", "length", "token_ids", "example_tokens", "sequence_id", "offset", "loss_tokens"]
    kinds = [key_kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

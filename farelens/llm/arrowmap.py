"""Columns computed from Arrow batches next to the columns a DataFrame already has."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BatchStep = Callable[[pa.RecordBatch], Sequence[pa.Array]]
BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Hand unused memory of this process back to the system.

    Workers outlive their tasks and would keep the memory of the largest one.  The C
    library keeps what numpy and tokenizers have freed until it is told to trim, which only
    glibc offers.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def then_release_memory(run: BatchMap) -> BatchMap:
    """The same function for ``mapInArrow``, whose worker hands its memory back when done."""

    def whole(batches):
        yield from run(batches)
        release_memory()

    return whole


def with_batch_columns(
    df: DataFrame, make_step: Callable[[], BatchStep], fields: Sequence[T.StructField],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``fields``, computed by a step that each task makes for itself.

    ``keep`` names the columns to carry along (default: all).  A column of ``df`` whose
    name equals that of a new one, in any case, is replaced by the new one.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if f.name.lower() not in new and (keep is None or f.name in keep)]
    names = [f.name for f in kept]
    all_names = [*names, *(f.name for f in fields)]

    def run(batches):
        step = make_step()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *step(batch)], names=all_names)
            del batch
        release_memory()

    return df.mapInArrow(run, T.StructType([*kept, *fields]))

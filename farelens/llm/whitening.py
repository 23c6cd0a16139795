"""Whitened principal components of embeddings, with exact integer statistics.

Entries are rounded down to multiples of 1/256, so that counts, sums and products of whole
numbers do not depend on how rows are spread over tasks.  Repeated vectors count once in
the statistics.  The driver handles one number per pair of dimensions, never vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.execution import materialize
from farelens.llm.exact_spectrum import characteristic_polynomial, eigenvectors, largest_roots

STEPS = 256


def whole_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows with a usable vector, and its entries times 256, rounded down, in ``x``.

    A vector is usable if it has entries, none of them null, infinite or not a number.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c)) & (F.size(vector) > 0)
    return df.where(F.coalesce(usable, F.lit(False))).withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, by blocks that double precision holds."""
    most = max(1, int(np.abs(x).max()))
    if most > 1 << 26:
        return x.astype(object).T.dot(x.astype(object))
    rows = max(1, (1 << 53) // most**2)
    total = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for k in range(0, len(x), rows):
        block = x[k : k + rows].astype(float)
        total = total + (block.T @ block).astype(np.int64)
    return total


def exact_moments(vectors: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors ``x``, sums of their entries and sums of products of two entries."""
    def run(batches):
        total = None
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0))
                x = np.column_stack([np.ones(len(x), np.int64), x])
                total = _products(x) + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            sums = pa.array([str(v) for v in total[i, j]]).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), sums], names=["i", "j", "s"])

    sums = vectors.select("x").mapInArrow(run, "i long, j long, s decimal(38,0)").groupBy("i", "j").agg(F.sum("s").alias("s"))
    found = {(r["i"], r["j"]): int(r["s"]) for r in sums.collect()}
    if not found:
        return 0, [], []
    d = max(j for _, j in found)
    return found[0, 0], [found[0, j] for j in range(1, d + 1)], [
        [found[min(i, j), max(i, j)] for j in range(1, d + 1)] for i in range(1, d + 1)]


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: counts and sums of the vectors it was fitted on, and components.

    ``axes`` has one row per component, already divided by its standard deviation;
    ``explained`` is each component's part of the total variance.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    explained: tuple[float, ...]


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Fit on distinct vectors ``x``.  Components without variance are left out."""
    n, sums, products = exact_moments(vectors)
    d = len(sums)
    scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(d)] for i in range(d)]
    trace = sum(scatter[i][i] for i in range(d))
    if not trace:
        return Whitening(n, tuple(sums), np.zeros((0, d)), ())
    polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
    roots, shift = largest_roots(polynomial, components, trace)
    variances = [root / 2**shift / n**2 for root in roots]
    axes = eigenvectors(scatter, roots, shift) / np.sqrt(variances)[:, None]
    return Whitening(n, tuple(sums), axes, tuple(root / 2**shift / trace for root in roots))


def whiten(vectors: DataFrame, fitted: Whitening, keep: list[str]) -> DataFrame:
    """Project each vector ``x``: the columns ``keep``, ``whitened`` (one number per component)
    and ``deviation``, the exact squared distance of n times the vector from the sums."""
    mean = np.array([s / fitted.n for s in fitted.sums]) if fitted.n else np.zeros(0)
    kind = [f for f in vectors.schema if f.name in keep]

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("x"))
            furthest = max(map(abs, fitted.sums)) + fitted.n * int(np.abs(x).max())
            off = x.astype(np.int64 if furthest**2 * len(mean) < 1 << 63 else object) * fitted.n - np.array(
                fitted.sums, dtype=object if furthest**2 * len(mean) >= 1 << 63 else np.int64)
            deviation = pa.array([str(v) for v in (off * off).sum(axis=1)]).cast(pa.decimal128(38, 0))
            whitened = (x - mean) @ fitted.axes.T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kind), pa.array(whitened.tolist(), pa.list_(pa.float64())), deviation],
                names=[*(f.name for f in kind), "whitened", "deviation"])

    columns = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kind), "whitened array<double>", "deviation decimal(38,0)"])
    return vectors.select(*[f.name for f in kind], "x").mapInArrow(run, columns)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(fitted.axes)
    rows = whiten(vectors, fitted, keep=[])
    w = F.col("whitened")
    sums = rows.agg(*[F.avg(w[i] * w[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i + 1)]).first() if k else None
    return max(abs(sums[f"p{i}_{j}"] - (i == j)) for i in range(k) for j in range(i + 1)) if sums else None


def whitened_components(df: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 4) -> DataFrame:
    """Whitened components of every usable vector, one row per vector and component.

    Columns: the key, component (from 1, by falling variance), n (distinct vectors fitted
    on), deviation, whitened, explained, identity_error.  Rows without a usable vector are
    left out, and so are components without variance: equal vectors alone give no rows.
    All vectors have the same length.
    """
    vectors = materialize(whole_vectors(df.select(key, vector), vector).select(key, "x"))
    distinct = materialize(vectors.select("x").distinct())
    fitted = fit_whitening(distinct, components)
    error = identity_error(distinct, fitted)
    rows = whiten(vectors, fitted, keep=[key]).select(key, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(e) for e in fitted.explained]).cast("array<double>")
    return rows.select(
        key, (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))

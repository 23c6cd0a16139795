"""Rows whose statistics are far from those of most others of their kind.

Means and covariances of each group come from its most typical rows only (the minimum
covariance determinant), so that junk cannot shift the scale it is measured on.  From a
start at the medians, every step measures all rows by their Mahalanobis distance and
estimates anew from the nearest three quarters, which never raises the determinant.

A step is one grouped sum: rows are added up by group and ring of distance, and the rings
tell which rows are nearest.  So a group may be of any size, and none is gathered or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.execution import broadcast_if_small, materialize

TYPICAL = 0.75
# Groups with fewer rows are measured with others of their language, or with all.
LEAST_ROWS = 200
ALL = "all"
RINGS_PER_DOUBLING = 16
ROWS_PER_TASK = 500_000
# Steps end when no determinant falls by 1 % any more; they never took more than ten.
SETTLED, MOST_STEPS = 0.01, 30


def chi_square(freedom: int, z: float) -> float:
    """Quantile of the chi-square distribution at a normal quantile ``z`` (Wilson-Hilferty)."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + z * part**0.5) ** 3


def _model(center: np.ndarray, covariance: np.ndarray) -> tuple[list[float], list[float], float]:
    root = np.linalg.cholesky(covariance + np.eye(len(center)))
    return center.tolist(), np.linalg.inv(root).ravel().tolist(), float(2 * np.log(np.diag(root)).sum())


def _distance(values: int) -> Column:
    """Squared distance of a row's ``point`` from its group's ``center``."""
    off = [F.col("point")[j] - F.col("center")[j] for j in range(values)]
    total = F.lit(0.0)
    for i in range(values):
        part = sum((F.col("inverse")[i * values + j] * off[j] for j in range(i + 1)), F.lit(0.0))
        total = total + part * part
    return total


def mark_outliers(df: DataFrame, statistics: dict[str, float], by: Sequence[str], fit_where: Column | None = None,
                  cutoff_z: float = 4.75) -> DataFrame:
    """Add ``distance`` (squared, 1 on average per statistic) and ``outlier`` to each row.

    ``statistics`` maps number columns to the spread below which a difference means nothing;
    it keeps a value that nearly all rows share from turning every other one into an outlier.
    ``by`` names the columns of a group, the broadest first; nulls are a value of their own.
    Groups of fewer than 200 rows are joined under the first column, then all together.
    Only rows with ``fit_where`` shape the estimates.  A row is an outlier beyond the
    chi-square quantile at ``cutoff_z`` normal deviations (4.75: one regular row in a
    million).  Rows with a null statistic, or for which nothing could be estimated, are none.
    """
    p = len(statistics)
    point = F.array(*[F.col(c).cast("double") / F.lit(float(noise)) for c, noise in statistics.items()])
    whole = F.lit(True) if fit_where is None else F.coalesce(fit_where, F.lit(False))
    rows = materialize(df.select(
        F.struct("*").alias("row"), point.alias("point"), (whole & ~F.exists(point, lambda v: v.isNull() | F.isnan(v))).alias("fits"),
        F.to_json(F.struct(*[F.col(c).cast("string").alias(f"g{k}") for k, c in enumerate(by)])).alias("narrow")))
    # A row here is a few numbers, so a few partitions hold them and every step stays short.
    few = max(df.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK)
    groups = broadcast_if_small(materialize(_groups(rows.where("fits"), len(by)).coalesce(few)))
    points = materialize(rows.coalesce(few).join(groups, "narrow", "left").select(
        "row", "point", "fits", F.coalesce("group", F.lit(ALL)).alias("group")))
    fitted = points.where("fits")
    quartiles = [F.percentile_approx(F.col("point")[j], [0.25, 0.5, 0.75], 1000).alias(f"q{j}") for j in range(p)]

    def start(group: pd.DataFrame) -> pd.DataFrame:
        q = np.array([group[f"q{j}"].iloc[0] for j in range(p)], dtype=float)
        center, inverse, volume = _model(q[:, 1], np.diag(((q[:, 2] - q[:, 0]) / 1.349) ** 2))
        return pd.DataFrame({"group": group["group"], "center": [center], "inverse": [inverse], "volume": [volume],
                             "scale": [1.0], "fall": [np.inf]})

    def step(rings: pd.DataFrame) -> pd.DataFrame:
        rings = rings.sort_values("ring")
        up_to = rings["n"].cumsum().to_numpy()
        near = rings.iloc[: 1 + int(np.searchsorted(up_to, TYPICAL * up_to[-1]))]
        n = near["n"].sum()
        center = np.array([near[f"s{j}"].sum() for j in range(p)]) / n
        covariance = np.zeros((p, p))
        for i in range(p):
            for j in range(i + 1):
                covariance[i, j] = covariance[j, i] = near[f"s{i}_{j}"].sum() / n - center[i] * center[j]
        middle = 2 ** ((rings["ring"].iloc[int(np.searchsorted(up_to, up_to[-1] / 2))] + 0.5) / RINGS_PER_DOUBLING) - 1
        center, inverse, volume = _model(center, covariance)
        # The nearest rows vary less than all do; the median distance tells by how much.
        return pd.DataFrame({"group": rings["group"].iloc[:1], "center": [center], "inverse": [inverse], "volume": [volume],
                             "scale": [max(1.0, middle / chi_square(p, 0))], "fall": [rings["before"].iloc[0] - volume]})

    model_kind = "group string, center array<double>, inverse array<double>, volume double, scale double, fall double"
    models = materialize(fitted.groupBy("group").agg(*quartiles).groupBy("group").applyInPandas(start, model_kind).coalesce(few))
    sums = [F.sum(F.col("point")[j]).alias(f"s{j}") for j in range(p)]
    sums += [F.sum(F.col("point")[i] * F.col("point")[j]).alias(f"s{i}_{j}") for i in range(p) for j in range(i + 1)]
    ring = F.floor(F.log2(_distance(p) + 1) * RINGS_PER_DOUBLING).alias("ring")
    for _ in range(MOST_STEPS):
        rings = fitted.join(broadcast_if_small(models), "group").groupBy("group", ring).agg(
            F.count("*").alias("n"), F.max("volume").alias("before"), *sums)
        models = materialize(rings.coalesce(few).groupBy("group").applyInPandas(step, model_kind).coalesce(few))
        fall = models.agg(F.max("fall")).first()[0]
        if fall is None or fall < SETTLED:
            break
    measured = points.join(broadcast_if_small(models), "group", "left").withColumn("distance", _distance(p) / F.col("scale"))
    far = (F.col("distance") > chi_square(p, cutoff_z)) & ~F.isnan("distance")
    return measured.select("row.*", "distance", F.coalesce(far, F.lit(False)).alias("outlier"))


def _groups(rows: DataFrame, levels: int) -> DataFrame:
    """The group that each narrowest group of rows is measured in: itself, or a broader one.

    Rows are counted once; what follows has one row per narrowest group.
    """
    names = rows.groupBy("narrow").agg(F.count("*").alias("n")).withColumn("group", F.lit(None).cast("string"))
    kind = ", ".join(f"g{k} string" for k in range(levels))
    names = names.withColumn("of", F.from_json("narrow", kind))
    for k in reversed(range(levels)):
        part = F.to_json(F.struct(*[F.col(f"of.g{j}") for j in range(k + 1)], F.lit(k).alias("level")))
        together = Window.partitionBy("part", F.col("group").isNull())
        names = names.withColumn("part", part).withColumn("group", F.coalesce(
            "group", F.when(F.sum("n").over(together) >= LEAST_ROWS, F.col("part"))))
    return names.select("narrow", "group")

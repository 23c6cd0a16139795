"""Metro pairs that carry more or less traffic than their ends and distance suggest.

The expected traffic of a pair is a factor of its origin, times one of its destination,
times one of its distance band, such that every origin, destination and band keeps its
actual total.  Route planners read pairs far below it as gaps.

Fitting the factors one side after the other takes hundreds of passes.  Newton's method
takes about ten: in each, Spark adds up the fit and its derivatives over all origins, which
leaves one equation per destination and band for the driver, however many pairs there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions import materialize, ratio
from farelens.operators.distance import with_metro_distance_bucket
from farelens.operators.prepare import attach_metros
from farelens.settings import DEFAULT_SETTINGS, Settings

# One equation is solved per destination metro and distance band.  The world has about
# 4,000 airports with scheduled flights; far more mean that the columns hold something else.
MAX_EQUATIONS = 6_000
# The totals of the last fit but one are off by at most this part; a further step follows.
TOTALS_WITHIN = 1e-9
MAX_STEPS = 100
# The largest change of a factor in one step, as a logarithm.
LONGEST_STEP = 3.0
# Origins of one task, whose expected traffic is a dense matrix there.  Each task gives as many
# sums as there are pairs of equations, so few tasks with many origins shuffle least.
ORIGINS_PER_TASK = 256


def metro_traffic_gaps(rates: DataFrame, metro_areas: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Actual and expected daily passengers of every directional pair of two metros.

    ``rates`` are the daily rates with the ``passengers`` they come from.  Those are whole
    numbers, so a distance at the edge of a band falls into the right one.
    Traffic within a metro and pairs without passengers are left out.  ``traffic_ratio``
    is actual over expected traffic, so below 1 a pair is thinner than its ends suggest.
    """
    pairs = (
        attach_metros(rates, metro_areas).where("origin_metro <> dest_metro").groupBy("origin_metro", "dest_metro")
        .agg(F.sum("pax_day").alias("pax_day"), ratio(F.sum(F.col("passengers") * F.col("nonstop_miles")), F.sum("passengers")).alias("metro_distance"))
        .where("pax_day > 0")
    )
    cells = materialize(with_metro_distance_bucket(pairs, settings).drop("metro_distance"))
    dests = _numbers(cells, "dest_metro", 0)
    bands = _numbers(cells, "metro_distance_bucket", len(dests))
    factors = _fit(_by_origin(cells, dests, bands), len(dests) + len(bands))

    session = rates.sparkSession
    of = lambda numbers, column, kind: F.broadcast(session.createDataFrame(
        [(value, float(factors[k])) for value, k in numbers.items()], f"{column} {kind}, {column}_factor double"))
    weighted = cells.join(of(dests, "dest_metro", "string"), "dest_metro").join(
        of(bands, "metro_distance_bucket", "double"), "metro_distance_bucket").withColumn(
        "weight", F.exp(F.col("dest_metro_factor") + F.col("metro_distance_bucket_factor")))
    origin = Window.partitionBy("origin_metro")
    expected = F.col("weight") / F.sum("weight").over(origin) * F.sum("pax_day").over(origin)
    return weighted.withColumn("expected_pax_day", expected).select(
        "origin_metro", "dest_metro", "metro_distance_bucket", "pax_day", "expected_pax_day",
        ratio(F.col("pax_day"), F.col("expected_pax_day")).alias("traffic_ratio"))


def _numbers(cells: DataFrame, column: str, first: int) -> dict:
    """A number for each value of a column, counted on from ``first``."""
    values = [r[0] for r in cells.select(column).distinct().limit(MAX_EQUATIONS + 1).collect()]
    if first + len(values) > MAX_EQUATIONS:
        raise ValueError(f"more than {MAX_EQUATIONS} destination metros and distance bands: expected traffic needs columns of metros")
    return {value: k for k, value in enumerate(sorted(values), first)}


def _by_origin(cells: DataFrame, dests: dict, bands: dict) -> DataFrame:
    """One row per origin with the numbers of its destinations and bands, and its traffic.

    No origin has more entries than there are destinations.
    """
    session = cells.sparkSession
    numbered = cells.join(F.broadcast(session.createDataFrame(list(dests.items()), "dest_metro string, dest int")), "dest_metro").join(
        F.broadcast(session.createDataFrame(list(bands.items()), "metro_distance_bucket double, band int")), "metro_distance_bucket")
    origins = materialize(numbered.groupBy("origin_metro").agg(F.collect_list(F.struct("dest", "band", "pax_day")).alias("c")).select(
        F.col("c.dest").alias("dest"), F.col("c.band").alias("band"), F.col("c.pax_day").alias("pax_day")))
    return origins.coalesce(1 + origins.count() // ORIGINS_PER_TASK)


def _fit(origins: DataFrame, n: int) -> np.ndarray:
    """Logarithms of the factors of all destinations and bands.

    The origins' own factors follow from their totals.  What is left is the lowest point of
    a convex function, whose slope is fitted less actual totals.  A step that leads uphill
    is halved.
    """
    at, step, lowest = np.zeros(n), np.zeros(n), np.inf
    for _ in range(MAX_STEPS if n else 0):
        height, fitted, actual, curvature = _totals(origins, at + step)
        if not height <= lowest + 1e-12 * abs(lowest):
            step = step / 2
            continue
        at, lowest = at + step, height
        # Factors are settled up to constants; the shortest solution leaves those alone.
        step = np.linalg.lstsq(curvature, actual - fitted, rcond=1e-12)[0]
        if np.abs(fitted / actual - 1).max() <= TOTALS_WITHIN:
            return at + step
        step *= min(1.0, LONGEST_STEP / np.abs(step).max())
    if n:
        raise RuntimeError(f"expected traffic did not settle in {MAX_STEPS} steps")
    return at


def _totals(origins: DataFrame, factors: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Height, fitted and actual totals and curvature at the given factors, over all origins."""
    n = len(factors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows 0 to n-1 hold the curvature, the next two the totals, the last the height.
        sums = np.zeros((n + 3, n))
        for batch in batches:
            for first in range(0, len(batch), ORIGINS_PER_TASK):
                _add_origins(sums, batch.slice(first, ORIGINS_PER_TASK), factors)
        # The curvature is symmetric: half of it is enough.
        sums[:n] = np.triu(sums[:n])
        i, j = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(sums[i, j])], names=["i", "j", "s"])

    found = origins.mapInArrow(run, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toArrow()
    sums = np.zeros((n + 3, n))
    sums[found["i"].to_numpy(), found["j"].to_numpy()] = found["s"].to_numpy()
    fitted, actual = sums[n], sums[n + 1]
    return sums[n + 2, 0] - actual @ factors, fitted, actual, sums[:n] + np.triu(sums[:n], 1).T


def _add_origins(sums: np.ndarray, rows: pa.RecordBatch, factors: np.ndarray) -> None:
    n = len(factors)
    dest, band, pax = (rows.column(c).flatten().to_numpy() for c in ("dest", "band", "pax_day"))
    origin = np.repeat(np.arange(len(rows)), rows.column("dest").value_lengths().to_numpy())
    weight = np.exp(factors[dest] + factors[band])
    weights, total = np.bincount(origin, weight), np.bincount(origin, pax)
    expected = weight * (total / weights)[origin]
    ends = np.zeros((len(rows), n))
    np.add.at(ends, (origin, dest), expected)
    np.add.at(ends, (origin, band), expected)
    fitted = ends.sum(axis=0)
    sums[:n] -= ends.T @ (ends / total[:, None])
    sums[np.arange(n), np.arange(n)] += fitted
    np.add.at(sums, (dest, band), expected)
    np.add.at(sums, (band, dest), expected)
    sums[n] += fitted
    sums[n + 1] += np.bincount(dest, pax, n) + np.bincount(band, pax, n)
    sums[n + 2, 0] += total @ np.log(weights)

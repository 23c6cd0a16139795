"""Column-level building blocks: safe ratios, quarter lengths and distance bands.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Like :func:`ratio`, but an undefined ratio is 0 (the endpoint metrics' rule)."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def quarter_days_col(year: Column, quarter: Column) -> Column:
    """Calendar days of a quarter under the Gregorian calendar.

    Counts the days from the quarter's first day to the next quarter's first day, so
    Q1 has 91 days in a leap year.  A quarter outside 1-4 fails the job.
    """
    start = F.make_date(year, quarter * 3 - 2, F.lit(1))
    days = F.datediff(F.add_months(start, 3), start)
    return (
        F.when(year.isNull() | quarter.isNull(), F.lit(None).cast("int"))
        .when(quarter.between(1, 4), days)
        .otherwise(
            F.raise_error(F.concat(F.lit("quarter outside 1-4: "), quarter.cast("string")))
        )
        .cast("int")
    )


def distance_band_midpoint(miles: Column, band: float) -> Column:
    """Midpoint of the half-open distance band holding ``miles``.

    With 200-mile bands, 0 and 199.9 give 100 and 200 gives 300.
    """
    return F.floor(miles / F.lit(float(band))).cast("double") * F.lit(float(band)) + F.lit(
        float(band) / 2.0
    )

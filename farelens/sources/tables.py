"""Adapters from stored tables to the ticket and lookup schemas the jobs use.

The ticket schema the operators expect, whatever the storage:

==============  ===============  =============================================
column          type             meaning
==============  ===============  =============================================
year, quarter   INT              quarter of travel
origin, dest    STRING           airport codes, compared exactly
carrier         STRING           ticketing carrier code, compared exactly
passengers      BIGINT           passengers on the record
market_fare     DECIMAL(18,2)    fare of the whole record (not per passenger)
nonstop_miles   DOUBLE           nonstop distance of the airport pair
source_file     STRING           delivered file the record came in
==============  ===============  =============================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICKET_COLUMNS = (
    "year",
    "quarter",
    "origin",
    "dest",
    "carrier",
    "passengers",
    "market_fare",
    "nonstop_miles",
    "source_file",
)


def tickets_from_market_table(market_tickets: DataFrame, *more: str) -> DataFrame:
    """Project a stored ticket-market table onto the ticket schema.

    Passengers are stored as whole numbers in a floating column (1.0) and become
    counts; fares become exact cents so that sums do not depend on row order.  ``more``
    names further columns to carry along as they are, such as the record's id or route.
    """
    return market_tickets.select(
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("origin").cast("string").alias("origin"),
        F.col("dest").cast("string").alias("dest"),
        F.col("ticket_carrier").cast("string").alias("carrier"),
        F.col("passengers").cast("bigint").alias("passengers"),
        F.col("market_fare").cast("decimal(18,2)").alias("market_fare"),
        F.col("nonstop_miles").cast("double").alias("nonstop_miles"),
        F.col("source_file").cast("string").alias("source_file"),
        *more,
    )


def carrier_lookup(carrier_profiles: DataFrame) -> DataFrame:
    """Carrier settings: ``carrier, ancillary_fee, extra_seats, is_ulcc``.

    Null values mean "not set" and fall back to the run's defaults.
    """
    return carrier_profiles.select(
        F.col("carrier").cast("string").alias("carrier"),
        F.col("ancillary_fee").cast("double").alias("ancillary_fee"),
        F.col("extra_seats").cast("double").alias("extra_seats"),
        F.coalesce(F.col("is_ulcc").cast("boolean"), F.lit(False)).alias("is_ulcc"),
    )


def metro_lookup(metro_areas: DataFrame) -> DataFrame:
    """One metro per listed airport: ``airport, metro``.

    An airport listed under two metros takes the one listed last (highest
    ``listed_order``).  Unlisted airports are their own metro; callers fill that in.
    """
    return metro_areas.groupBy(F.col("airport").cast("string").alias("airport")).agg(
        F.max_by(F.col("metro").cast("string"), F.col("listed_order")).alias("metro")
    )

"""Preparation: from sampled ticket records to the base table of carrier-market rows.

The only steps that touch every ticket record are here (the carrier filter, the
period scan and the consolidation).  Both aggregations combine map-side, so a hot
airport or carrier costs no more than one pre-aggregated row per task and key;
everything after the consolidation is bounded by airport pairs x carriers x
distances, however many tickets are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import broadcast_if_small, quarter_days_col, ratio
from farelens.settings import DEFAULT_SETTINGS, Settings
from farelens.sources.tables import carrier_lookup, metro_lookup

KEY = ("origin", "dest", "carrier", "nonstop_miles")
BASE_COLUMNS = (
    "origin",
    "dest",
    "carrier",
    "nonstop_miles",
    "passengers",
    "market_fare",
    "pax_day",
    "adj_pax_day",
    "revenue_day",
    "total_revenue_day",
    "origin_metro",
    "dest_metro",
)
# What later steps need besides the base table.  Floors and shares are tested on whole
# passengers: ``estimated_pax`` is the number a row stands for over the period, so that
# sums are exact and a row exactly at a floor passes it.
POPULATION_COLUMNS = (*BASE_COLUMNS, "is_ulcc", "estimated_pax", "analysis_days")


def valid_carriers(tickets: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Drop records sold under the invalid carrier codes (exact text match)."""
    carrier = F.col("carrier")
    return tickets.where(carrier.isNull() | ~carrier.isin(*settings.invalid_carriers))


def with_complete_keys(tickets: DataFrame) -> DataFrame:
    """Keep records whose origin, destination and nonstop distance are all known."""
    return tickets.where(
        F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("nonstop_miles").isNotNull()
    )


def quarter_days(tickets: DataFrame) -> DataFrame:
    """Calendar days of each (year, quarter) present in the tickets."""
    periods = tickets.select("year", "quarter").distinct()
    return periods.select(
        "year", "quarter", quarter_days_col(F.col("year"), F.col("quarter")).alias("days")
    )


def analysis_days_frame(tickets: DataFrame) -> DataFrame:
    """One row: the number of distinct quarters and their total calendar days.

    Taken over every record, before any is dropped; a quarter delivered in several
    files counts once.
    """
    return quarter_days(tickets).agg(
        F.count("*").cast("int").alias("periods"),
        F.sum("days").cast("int").alias("analysis_days"),
    )


def analysis_days(tickets: DataFrame) -> int:
    """The divisor of every daily rate, as a number (one small aggregate)."""
    row = analysis_days_frame(tickets).first()
    if row is None or not row["analysis_days"]:
        raise ValueError("the tickets cover no quarter, so no daily rate can be computed")
    return int(row["analysis_days"])


def consolidate_tickets(valid_tickets: DataFrame) -> DataFrame:
    """Total passengers and fares per origin, destination, carrier and distance.

    Every record counts, repeats included.  Null passengers count 0; fares are summed
    as given (a record's fare is its total, not per passenger), nulls skipped, 0 when
    all are null.  Records with an unknown key are dropped.
    """
    return (
        with_complete_keys(valid_tickets)
        .groupBy(*KEY)
        .agg(
            F.sum(F.coalesce(F.col("passengers"), F.lit(0))).cast("bigint").alias("passengers"),
            F.coalesce(F.sum("market_fare"), F.lit(0))
            .cast("decimal(18,2)")
            .alias("market_fare"),
        )
    )


def period_totals(tickets: DataFrame, *groups: str) -> DataFrame:
    """Totals per quarter and row key (and ``groups``), over all records, unusable ones included.

    The result is a ticket table itself: consolidating it, or asking it for its quarters,
    gives what the records would.  A job that needs both writes it once and leaves the
    records alone.  ``records`` is how many of them a row stands for.
    """
    return tickets.groupBy("year", "quarter", *KEY, *groups).agg(
        F.count("*").alias("records"),
        F.sum("passengers").alias("passengers"),
        F.sum("market_fare").alias("market_fare"),
    )


def daily_rates(consolidated: DataFrame, days: int, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Scale sample totals to estimated passengers and fare revenue per day.

    Computed from the exact integer and decimal sums in one division, so 92
    passengers in a 92-day quarter give exactly 10 a day.
    """
    scale = float(settings.sample_scale)
    return consolidated.withColumns(
        {
            "pax_day": F.col("passengers").cast("double") * F.lit(scale) / F.lit(days),
            "revenue_day": F.col("market_fare").cast("double") * F.lit(scale) / F.lit(days),
        }
    )


def attach_carrier_settings(
    rates: DataFrame, carrier_profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the carrier's fee and seat density, then density-adjusted pax and total revenue.

    ``adj_pax_day = pax_day / (1 + extra_seats)`` and
    ``total_revenue_day = revenue_day + ancillary_fee * pax_day``; carriers missing
    from the lookup, or with a null value, take the defaults.
    """
    lookup = broadcast_if_small(carrier_lookup(carrier_profiles))
    joined = rates.join(lookup, on="carrier", how="left")
    return joined.withColumns(
        {
            "ancillary_fee": F.coalesce(F.col("ancillary_fee"), F.lit(float(settings.default_ancillary_fee))),
            "extra_seats": F.coalesce(F.col("extra_seats"), F.lit(float(settings.default_extra_seats))),
            "is_ulcc": F.coalesce(F.col("is_ulcc"), F.lit(False)),
        }
    ).withColumns(
        {
            "adj_pax_day": F.col("pax_day") / (F.lit(1.0) + F.col("extra_seats")),
            "total_revenue_day": F.col("revenue_day") + F.col("ancillary_fee") * F.col("pax_day"),
        }
    )


def attach_metros(df: DataFrame, metro_areas: DataFrame) -> DataFrame:
    """Label both ends of each row with their metro; an unlisted airport is its own metro."""
    lookup = broadcast_if_small(metro_lookup(metro_areas))
    origin_lookup = lookup.select(F.col("airport").alias("origin"), F.col("metro").alias("__om"))
    dest_lookup = lookup.select(F.col("airport").alias("dest"), F.col("metro").alias("__dm"))
    return (
        df.join(origin_lookup, on="origin", how="left")
        .join(dest_lookup, on="dest", how="left")
        .withColumn("origin_metro", F.coalesce(F.col("__om"), F.col("origin")))
        .withColumn("dest_metro", F.coalesce(F.col("__dm"), F.col("dest")))
        .drop("__om", "__dm")
    )


def metro_mapping(tickets: DataFrame, metro_areas: DataFrame) -> DataFrame:
    """Metro area of every airport code occurring as origin or destination."""
    airports = (
        tickets.select(F.col("origin").alias("airport"))
        .union(tickets.select(F.col("dest").alias("airport")))
        .where(F.col("airport").isNotNull())
        .distinct()
    )
    lookup = broadcast_if_small(metro_lookup(metro_areas))
    return airports.join(lookup, on="airport", how="left").select(
        "airport", F.coalesce(F.col("metro"), F.col("airport")).alias("metro")
    )


def build_population(
    tickets: DataFrame,
    carrier_profiles: DataFrame,
    metro_areas: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    days: int | None = None,
) -> DataFrame:
    """The full population: the base table with the columns later steps need.

    ``days`` defaults to :func:`analysis_days` over the same tickets.
    """
    if days is None:
        days = analysis_days(tickets)
    consolidated = consolidate_tickets(valid_carriers(tickets, settings))
    rates = daily_rates(consolidated, days, settings).withColumns(
        {"estimated_pax": F.col("passengers") * F.lit(settings.sample_scale), "analysis_days": F.lit(days)}
    )
    with_carrier = attach_carrier_settings(rates, carrier_profiles, settings)
    return attach_metros(with_carrier, metro_areas).select(*POPULATION_COLUMNS)


def base_table(
    tickets: DataFrame,
    carrier_profiles: DataFrame,
    metro_areas: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Consolidated carrier-market rows with daily rates, adjustments and metros."""
    return build_population(tickets, carrier_profiles, metro_areas, settings).select(*BASE_COLUMNS)


def row_fares(population: DataFrame) -> dict:
    """Per-row fares and yields (dollars per passenger, per passenger-mile)."""
    fare = ratio(F.col("revenue_day"), F.col("pax_day"))
    total_fare = ratio(F.col("total_revenue_day"), F.col("pax_day"))
    adj_fare = ratio(F.col("total_revenue_day"), F.col("adj_pax_day"))
    miles = F.col("nonstop_miles")
    return {
        "fare_pax": fare,
        "total_fare_pax": total_fare,
        "adj_fare_pax": adj_fare,
        "yield": ratio(fare, miles),
        "total_yield": ratio(total_fare, miles),
        "adj_total_yield": ratio(adj_fare, miles),
    }


# Reference SQL (DuckDB) over the stored tables, used by the tests as an independent
# statement of the same rules.  The CTEs below are shared by the other operators'
# reference SQL; they end in ``base``, the full population.
PERIOD_CTES = """
periods AS (
    SELECT DISTINCT year, quarter FROM market_tickets
),
period_days AS (
    SELECT year, quarter,
           CAST(date_diff('day', make_date(year, quarter * 3 - 2, 1),
                          CAST(make_date(year, quarter * 3 - 2, 1) + INTERVAL 3 MONTH AS DATE)) AS INTEGER) AS days
    FROM periods
),
analysis AS (
    SELECT CAST(count(*) AS INTEGER) AS periods, CAST(sum(days) AS INTEGER) AS analysis_days
    FROM period_days
)"""

VALID_CTE = """
valid AS (
    SELECT * FROM market_tickets
    WHERE ticket_carrier IS NULL OR ticket_carrier NOT IN ('--', '99')
)"""

CONSOLIDATED_CTE = """
consolidated AS (
    SELECT origin, dest, ticket_carrier AS carrier, nonstop_miles,
           CAST(sum(coalesce(CAST(passengers AS BIGINT), 0)) AS BIGINT) AS passengers,
           CAST(coalesce(sum(CAST(market_fare AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2)) AS market_fare
    FROM valid
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND nonstop_miles IS NOT NULL
    GROUP BY origin, dest, ticket_carrier, nonstop_miles
)"""

BASE_CTES = (
    "WITH"
    + PERIOD_CTES
    + ","
    + VALID_CTE
    + ","
    + CONSOLIDATED_CTE
    + """,
rates AS (
    SELECT c.*, c.passengers * 10 AS estimated_pax, a.analysis_days,
           CAST(c.passengers AS DOUBLE) * 10 / a.analysis_days AS pax_day,
           CAST(c.market_fare AS DOUBLE) * 10 / a.analysis_days AS revenue_day
    FROM consolidated c CROSS JOIN analysis a
),
carrier_settings AS (
    SELECT carrier, ancillary_fee, extra_seats, coalesce(is_ulcc, false) AS is_ulcc
    FROM carrier_profiles
),
metro AS (
    SELECT airport, arg_max(metro, listed_order) AS metro FROM metro_areas GROUP BY airport
),
base AS (
    SELECT r.origin, r.dest, r.carrier, r.nonstop_miles, r.passengers, r.market_fare,
           r.pax_day,
           r.pax_day / (1 + coalesce(cs.extra_seats, 0)) AS adj_pax_day,
           r.revenue_day,
           r.revenue_day + coalesce(cs.ancillary_fee, 7) * r.pax_day AS total_revenue_day,
           coalesce(mo.metro, r.origin) AS origin_metro,
           coalesce(md.metro, r.dest) AS dest_metro,
           coalesce(cs.is_ulcc, false) AS is_ulcc, r.estimated_pax, r.analysis_days
    FROM rates r
    LEFT JOIN carrier_settings cs ON r.carrier = cs.carrier
    LEFT JOIN metro mo ON r.origin = mo.airport
    LEFT JOIN metro md ON r.dest = md.airport
)"""
)

VALID_CARRIERS_SQL = (
    "WITH" + VALID_CTE + """
SELECT mkt_id, year, quarter, origin, dest, ticket_carrier AS carrier, passengers, market_fare,
       nonstop_miles, source_file
FROM valid"""
)

QUARTER_DAYS_SQL = "WITH" + PERIOD_CTES + "\nSELECT year, quarter, days FROM period_days"

ANALYSIS_DAYS_SQL = "WITH" + PERIOD_CTES + "\nSELECT periods, analysis_days FROM analysis"

CONSOLIDATE_TICKETS_SQL = "WITH" + VALID_CTE + "," + CONSOLIDATED_CTE + "\nSELECT * FROM consolidated"

DAILY_RATES_SQL = BASE_CTES + """
SELECT origin, dest, carrier, nonstop_miles, pax_day, revenue_day FROM rates"""

DENSITY_ADJUSTED_PAX_SQL = BASE_CTES + """
SELECT b.origin, b.dest, b.carrier, b.nonstop_miles,
       CAST(coalesce(cs.extra_seats, 0) AS DOUBLE) AS extra_seats, b.adj_pax_day
FROM base b LEFT JOIN carrier_settings cs ON b.carrier = cs.carrier"""

ANCILLARY_REVENUE_SQL = BASE_CTES + """
SELECT b.origin, b.dest, b.carrier, b.nonstop_miles,
       CAST(coalesce(cs.ancillary_fee, 7) AS DOUBLE) AS ancillary_fee, b.total_revenue_day
FROM base b LEFT JOIN carrier_settings cs ON b.carrier = cs.carrier"""

METRO_MAPPING_SQL = """
WITH metro AS (
    SELECT airport, arg_max(metro, listed_order) AS metro FROM metro_areas GROUP BY airport
),
airports AS (
    SELECT origin AS airport FROM market_tickets WHERE origin IS NOT NULL
    UNION
    SELECT dest AS airport FROM market_tickets WHERE dest IS NOT NULL
)
SELECT a.airport, coalesce(m.metro, a.airport) AS metro
FROM airports a LEFT JOIN metro m ON a.airport = m.airport"""

BASE_TABLE_SQL = BASE_CTES + """
SELECT origin, dest, carrier, nonstop_miles, passengers, market_fare, pax_day, adj_pax_day,
       revenue_day, total_revenue_day, origin_metro, dest_metro
FROM base"""

CARRIER_FARES_YIELDS_SQL = BASE_CTES + """
SELECT origin, dest, carrier, nonstop_miles,
       revenue_day / nullif(pax_day, 0) AS fare_pax,
       total_revenue_day / nullif(pax_day, 0) AS total_fare_pax,
       total_revenue_day / nullif(adj_pax_day, 0) AS adj_fare_pax,
       (revenue_day / nullif(pax_day, 0)) / nullif(nonstop_miles, 0) AS yield,
       (total_revenue_day / nullif(pax_day, 0)) / nullif(nonstop_miles, 0) AS total_yield,
       (total_revenue_day / nullif(adj_pax_day, 0)) / nullif(nonstop_miles, 0) AS adj_total_yield
FROM base"""

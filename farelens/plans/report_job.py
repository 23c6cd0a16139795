"""The report job: ticket records in, the 52-column competition report out.

Stages and where data moves:

1. One pass over the tickets totals them per quarter, origin, dest, carrier and
   distance, combining map-side, and writes the totals.  The quarters analysed and
   the base table both come from them, so delivered files are parsed once.  This is
   the only stage that grows with the ticket volume.
2. The base table -- bounded by airport pairs x carriers x distances -- is
   written to the checkpoint folder.
3. Pruning loops over that table: one shuffle of the surviving rows by metro pair,
   one checkpoint and one count per round.
4. Both populations are enriched (market and metro windows on one shuffle by metro
   pair; endpoint, band and origin aggregates written and joined back by
   size-checked broadcast), floored and blended on the full row key, numbered by a
   distributed sort and labelled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions import materialize, quarter_days_col, ratio
from farelens.operators import distance, endpoints, markets, pruning, quality, report
from farelens.operators.prepare import (
    KEY,
    analysis_days,
    attach_carrier_settings,
    build_population,
    period_totals,
    valid_carriers,
    with_complete_keys,
)
from farelens.settings import DEFAULT_SETTINGS, Settings


def enrich(
    population: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    kinds: Sequence[str] = endpoints.ENDPOINT_KINDS,
) -> DataFrame:
    """Every market, metro, endpoint and distance metric for every row of a population.

    The population is treated as the whole world: all sums run over its rows only.
    One shuffle by metro pair serves the market, carrier-in-pair and pair windows.
    The population should be a written table (as ``ReportJob`` keeps both): the
    windows are then cheap enough to compute again for the band and origin tables
    that read them, rather than writing the windowed rows.
    """
    rows = markets.with_metro_metrics(markets.with_market_metrics(markets.by_pair(population)))
    rows = distance.with_distance_metrics(rows, settings)
    return endpoints.with_endpoint_metrics(rows, population, kinds)


class ReportJob:
    """One report run over a ticket DataFrame and the two lookups.

    Intermediate results are computed once, on first use; the populations are
    written to the session's checkpoint folder.
    """

    def __init__(
        self,
        tickets: DataFrame,
        carrier_profiles: DataFrame,
        metro_areas: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.tickets = tickets
        self.carrier_profiles = carrier_profiles
        self.metro_areas = metro_areas
        self.settings = settings

    @property
    def spark(self) -> SparkSession:
        return self.tickets.sparkSession

    @cached_property
    def totals(self) -> DataFrame:
        """The tickets totalled per quarter and row key, written to the checkpoint folder."""
        return materialize(period_totals(self.tickets))

    @cached_property
    def days(self) -> int:
        return analysis_days(self.totals)

    @cached_property
    def population(self) -> DataFrame:
        """The full population (base table plus ``is_ulcc``), written to the checkpoint folder.

        It is written hash-partitioned by metro pair, so each partition holds whole
        pairs and the partition count is set by the population's own size, not by the
        ticket aggregate it comes from (which adaptive execution may coalesce to fewer
        partitions than there are cores for every later stage that reads it).
        """
        pop = build_population(
            self.totals, self.carrier_profiles, self.metro_areas, self.settings, days=self.days
        )
        return materialize(markets.by_pair(pop))

    @cached_property
    def pruning_run(self) -> pruning.PruningRun:
        return pruning.run_pruning(self.population, self.settings)

    @cached_property
    def pruned_population(self) -> DataFrame:
        return self.pruning_run.pruned

    def enriched(self, population: str, kinds: Sequence[str] = endpoints.ENDPOINT_KINDS) -> DataFrame:
        pop = self.population if population == report.FULL else self.pruned_population
        return enrich(pop, self.settings, kinds)

    def floored(self, population: str, kinds: Sequence[str] = endpoints.ENDPOINT_KINDS) -> DataFrame:
        return report.report_thresholds(self.enriched(population, kinds), self.settings)

    def passing(self, population: str) -> DataFrame:
        """Rows of a population that pass the report floors, with only what the floors read."""
        pop = self.population if population == report.FULL else self.pruned_population
        return report.report_thresholds(markets.with_metro_metrics(markets.by_pair(pop)), self.settings)

    @cached_property
    def report_rows(self) -> DataFrame:
        """Report rows: the full population after the report floors (kinds the report reads)."""
        return self.floored(report.FULL, report.REPORT_ENDPOINT_KINDS)

    @cached_property
    def pruned_report_rows(self) -> DataFrame:
        return self.floored(report.PRUNED, report.REPORT_ENDPOINT_KINDS)

    @cached_property
    def blended(self) -> DataFrame:
        return report.blend(self.report_rows, self.pruned_report_rows)

    @cached_property
    def report(self) -> DataFrame:
        """The 52 labelled columns, sorted in report order."""
        return report.labelled(report.in_report_order(self.blended))

    def row_set(self) -> DataFrame:
        return report.report_row_set(
            self.passing(report.FULL), self.pruned_population, self.passing(report.PRUNED)
        )

    def flow_check(self) -> DataFrame:
        """Per-file directional flow summary of the same tickets."""
        return quality.flow_balance_check(valid_carriers(self.tickets, self.settings), self.settings)

    def write_report(self, path: str) -> DataFrame:
        """Write the report as headed CSV to ``path`` (replacing it) and return the report."""
        from farelens.sources.sink import write_report_csv

        out = self.report
        write_report_csv(out, path)
        return out

    def population_counts(self) -> DataFrame:
        """Row counts at each stage of this run, as one row."""
        invalid = F.col("carrier").isin(*self.settings.invalid_carriers)
        incomplete = F.col("origin").isNull() | F.col("dest").isNull() | F.col("nonstop_miles").isNull()
        records, invalid = F.col("records"), F.coalesce(invalid, F.lit(False))
        ticket_counts = self.totals.agg(
            F.sum(records).alias("tickets"),
            F.sum(F.when(invalid, records).otherwise(0)).alias("invalid"),
            F.sum(F.when(~invalid & incomplete, records).otherwise(0)).alias("null_keys"),
        ).first()
        pop_counts = self.population.agg(
            F.count("*").alias("rows"),
            F.count_distinct("origin", "dest").alias("markets"),
            F.count_if(F.col("pax_day") >= F.lit(self.settings.pruning.row_pax_day)).alias("after_row_floor"),
        ).first()
        base_rows, markets_n, after_row_floor = pop_counts["rows"], pop_counts["markets"], pop_counts["after_row_floor"]
        run = self.pruning_run
        pruned_rows = run.trace[-1][1]
        report_rows = self.passing(report.FULL).count()
        report_rows_pruned = self.row_set().where(F.col("has_pruned_values")).count()
        flags = quality.flow_imbalance(
            quality.flow_pairs(valid_carriers(self.tickets, self.settings), self.settings), self.settings
        )
        flow = flags.agg(F.count("*").alias("n"), F.count_if(F.col("flagged")).alias("f")).first()
        row = (
            int(ticket_counts["tickets"]),
            int(ticket_counts["invalid"]),
            int(ticket_counts["null_keys"]),
            int(self.days),
            int(base_rows),
            int(markets_n),
            int(after_row_floor),
            int(run.rounds),
            int(pruned_rows),
            int(report_rows),
            int(report_rows_pruned),
            int(flow["n"]),
            int(flow["f"]),
        )
        schema = (
            "tickets BIGINT, invalid_carrier_rows BIGINT, null_key_rows BIGINT, analysis_days INT, "
            "base_rows BIGINT, markets BIGINT, after_row_floor BIGINT, pruning_rounds INT, "
            "pruned_rows BIGINT, report_rows BIGINT, report_rows_pruned BIGINT, flow_pairs BIGINT, "
            "flagged_flow_pairs BIGINT"
        )
        return self.spark.createDataFrame([row], schema)


def quarterly_carrier_shares(
    tickets: DataFrame, carrier_profiles: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Market shares and total fare premiums of each quarter taken alone.

    Each quarter's rows are consolidated and scaled by that quarter's own calendar
    days; late supplements count in the quarter they report.
    """
    valid = with_complete_keys(valid_carriers(tickets, settings))
    agg = valid.groupBy("year", "quarter", *KEY).agg(
        F.sum(F.coalesce(F.col("passengers"), F.lit(0))).cast("bigint").alias("passengers"),
        F.coalesce(F.sum("market_fare"), F.lit(0)).cast("decimal(18,2)").alias("market_fare"),
    )
    days = quarter_days_col(F.col("year"), F.col("quarter"))
    scale = F.lit(float(settings.sample_scale))
    rates = agg.withColumns(
        {
            "pax_day": F.col("passengers").cast("double") * scale / days,
            "revenue_day": F.col("market_fare").cast("double") * scale / days,
        }
    )
    rows = attach_carrier_settings(rates, carrier_profiles, settings)
    w = Window.partitionBy("year", "quarter", "origin", "dest")
    rows = rows.withColumns(
        {
            "market_pax_day": F.sum("pax_day").over(w),
            "__mt": F.sum("total_revenue_day").over(w),
        }
    )
    total_fare = ratio(F.col("total_revenue_day"), F.col("pax_day"))
    return rows.select(
        "year",
        "quarter",
        *KEY,
        "pax_day",
        "market_pax_day",
        ratio(F.col("pax_day"), F.col("market_pax_day")).alias("market_share"),
        total_fare.alias("total_fare_pax"),
        ratio(total_fare, ratio(F.col("__mt"), F.col("market_pax_day"))).alias("market_total_fare_premium"),
    )


# Reference SQL (DuckDB) over the stored tables.
QUARTERLY_CARRIER_SHARES_SQL = """
WITH valid AS (
    SELECT * FROM market_tickets
    WHERE (ticket_carrier IS NULL OR ticket_carrier NOT IN ('--', '99'))
      AND origin IS NOT NULL AND dest IS NOT NULL AND nonstop_miles IS NOT NULL
),
q AS (
    SELECT year, quarter, origin, dest, ticket_carrier AS carrier, nonstop_miles,
           sum(coalesce(CAST(passengers AS BIGINT), 0)) AS passengers,
           coalesce(sum(CAST(market_fare AS DECIMAL(18, 2))), 0) AS market_fare
    FROM valid GROUP BY ALL
),
qd AS (
    SELECT *, date_diff('day', make_date(year, quarter * 3 - 2, 1),
                        CAST(make_date(year, quarter * 3 - 2, 1) + INTERVAL 3 MONTH AS DATE)) AS days
    FROM q
),
r AS (
    SELECT qd.*, CAST(passengers AS DOUBLE) * 10 / days AS pax_day,
           CAST(market_fare AS DOUBLE) * 10 / days AS revenue_day,
           coalesce(cp.ancillary_fee, 7) AS fee
    FROM qd LEFT JOIN carrier_profiles cp ON qd.carrier = cp.carrier
),
t AS (
    SELECT *, revenue_day + fee * pax_day AS total_revenue_day,
           sum(pax_day) OVER (PARTITION BY year, quarter, origin, dest) AS market_pax_day,
           sum(revenue_day + fee * pax_day) OVER (PARTITION BY year, quarter, origin, dest) AS market_total
    FROM r
)
SELECT year, quarter, origin, dest, carrier, nonstop_miles, pax_day, market_pax_day,
       pax_day / nullif(market_pax_day, 0) AS market_share,
       total_revenue_day / nullif(pax_day, 0) AS total_fare_pax,
       (total_revenue_day / nullif(pax_day, 0)) / nullif(market_total / nullif(market_pax_day, 0), 0)
           AS market_total_fare_premium
FROM t"""

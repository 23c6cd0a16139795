"""One function per published query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the stored tables as Parquet: ``market_tickets``,
``ticket_files``, ``carrier_profiles`` and ``metro_areas``.  Each function returns a
DataFrame; the report-level ones run the pruning loop (with checkpoints) on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import ratio, scratch_path
from farelens.operators import (
    competition,
    connections,
    distance,
    endpoints,
    fares,
    legs,
    markets,
    prepare,
    pruning,
    quality,
    report,
    sampling,
    traffic_gaps,
)
from farelens.operators.prepare import BASE_COLUMNS, KEY
from farelens.plans import restatement
from farelens.plans.report_job import ReportJob, enrich
from farelens.plans.report_job import quarterly_carrier_shares as _quarterly_carrier_shares
from farelens.settings import DEFAULT_SETTINGS
from farelens.sources import cleanup
from farelens.sources.delivered_files import header_check
from farelens.sources.sink import read_report_csv, write_report_csv
from farelens.sources.tables import tickets_from_market_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets_from_market_table(_table(spark, tables_dir, "market_tickets"))


def _tickets_with(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    return tickets_from_market_table(_table(spark, tables_dir, "market_tickets"), *more)


def job(spark: SparkSession, tables_dir: str) -> ReportJob:
    return ReportJob(
        tickets(spark, tables_dir),
        _table(spark, tables_dir, "carrier_profiles"),
        _table(spark, tables_dir, "metro_areas"),
        DEFAULT_SETTINGS,
    )


def population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job(spark, tables_dir).population


# --- preparation -------------------------------------------------------------------


def valid_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _table(spark, tables_dir, "market_tickets").withColumnRenamed("ticket_carrier", "carrier")
    return prepare.valid_carriers(raw, DEFAULT_SETTINGS).select(
        "mkt_id", "year", "quarter", "origin", "dest", "carrier", "passengers", "market_fare",
        "nonstop_miles", "source_file",
    )


def quarter_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.quarter_days(tickets(spark, tables_dir))


def analysis_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.analysis_days_frame(tickets(spark, tables_dir))


def consolidate_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.consolidate_tickets(prepare.valid_carriers(tickets(spark, tables_dir), DEFAULT_SETTINGS))


def daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tickets(spark, tables_dir)
    consolidated = prepare.consolidate_tickets(prepare.valid_carriers(t, DEFAULT_SETTINGS))
    return prepare.daily_rates(consolidated, prepare.analysis_days(t), DEFAULT_SETTINGS).select(
        *KEY, "pax_day", "revenue_day"
    )


def density_adjusted_pax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_carrier_settings(spark, tables_dir).select(*KEY, "extra_seats", "adj_pax_day")


def ancillary_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_carrier_settings(spark, tables_dir).select(*KEY, "ancillary_fee", "total_revenue_day")


def _with_carrier_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tickets(spark, tables_dir)
    consolidated = prepare.consolidate_tickets(prepare.valid_carriers(t, DEFAULT_SETTINGS))
    rates = prepare.daily_rates(consolidated, prepare.analysis_days(t), DEFAULT_SETTINGS)
    return prepare.attach_carrier_settings(rates, _table(spark, tables_dir, "carrier_profiles"), DEFAULT_SETTINGS)


def metro_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.metro_mapping(tickets(spark, tables_dir), _table(spark, tables_dir, "metro_areas"))


def base_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.base_table(
        tickets(spark, tables_dir),
        _table(spark, tables_dir, "carrier_profiles"),
        _table(spark, tables_dir, "metro_areas"),
        DEFAULT_SETTINGS,
    )


def ticket_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_check(_table(spark, tables_dir, "ticket_files"))


def ticket_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean and the quarantine table and return the rows of both."""
    path = scratch_path(spark, "clean-tickets")
    cleanup.write_clean_tickets(_tickets_with(spark, tables_dir, "mkt_id"), path, DEFAULT_SETTINGS)
    clean = cleanup.read_clean_tickets(spark, path).withColumn("reject_reason", F.lit(None).cast("string"))
    return clean.unionByName(cleanup.read_quarantine(spark, path)).select(
        "mkt_id", "copies", "year", "quarter", "origin", "dest", "carrier", "passengers", "market_fare", "nonstop_miles",
        "reject_reason",
    )


# --- markets and metros ------------------------------------------------------------


def carrier_fares_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.carrier_fares_yields(population(spark, tables_dir))


def market_fares_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.market_fares_yields(population(spark, tables_dir))


def market_share_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.market_share_premiums(population(spark, tables_dir))


def carrier_metro_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.carrier_metro_yields(population(spark, tables_dir))


def metro_fares_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.metro_fares_yields(population(spark, tables_dir))


def metro_share_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.metro_share_premiums(population(spark, tables_dir))


def carrier_market_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.carrier_market_scorecard(population(spark, tables_dir))


def carrier_system_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.carrier_system_profile(population(spark, tables_dir))


def market_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return competition.market_concentration(population(spark, tables_dir))


def metro_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return competition.metro_concentration(population(spark, tables_dir))


def quarterly_market_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return competition.quarterly_market_entry(tickets(spark, tables_dir), DEFAULT_SETTINGS)


def ulcc_market_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return competition.ulcc_market_presence(population(spark, tables_dir))


def quarterly_carrier_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quarterly_carrier_shares(
        tickets(spark, tables_dir), _table(spark, tables_dir, "carrier_profiles"), DEFAULT_SETTINGS
    )


def merger_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tickets(spark, tables_dir)
    consolidated = prepare.consolidate_tickets(prepare.valid_carriers(t, DEFAULT_SETTINGS))
    return competition.merger_overlap(consolidated, prepare.analysis_days(t), DEFAULT_SETTINGS)


# --- fares and routes --------------------------------------------------------------


def fare_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.fare_distribution(prepare.valid_carriers(tickets(spark, tables_dir), DEFAULT_SETTINGS))


def carrier_fare_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.carrier_fare_index(population(spark, tables_dir))


def carrier_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.carrier_price_trend(prepare.valid_carriers(tickets(spark, tables_dir), DEFAULT_SETTINGS))


def sampling_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets_with(spark, tables_dir, "itin_id")
    return sampling.sampling_error(prepare.valid_carriers(t, DEFAULT_SETTINGS), prepare.analysis_days(t), DEFAULT_SETTINGS)


def connecting_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets_with(spark, tables_dir, "airport_group")
    return connections.connecting_traffic(prepare.valid_carriers(t, DEFAULT_SETTINGS), prepare.analysis_days(t), DEFAULT_SETTINGS)


def leg_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets_with(spark, tables_dir, "airport_group")
    return legs.leg_revenue(prepare.valid_carriers(t, DEFAULT_SETTINGS), prepare.analysis_days(t), DEFAULT_SETTINGS)


def metro_traffic_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tickets(spark, tables_dir)
    consolidated = prepare.consolidate_tickets(prepare.valid_carriers(t, DEFAULT_SETTINGS))
    rates = prepare.daily_rates(consolidated, prepare.analysis_days(t), DEFAULT_SETTINGS)
    return traffic_gaps.metro_traffic_gaps(rates, _table(spark, tables_dir, "metro_areas"), DEFAULT_SETTINGS)


# --- endpoints ---------------------------------------------------------------------


def carrier_endpoint_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.carrier_endpoint_profile(population(spark, tables_dir))


def endpoint_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.endpoint_benchmark(population(spark, tables_dir))


def endpoint_share_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.endpoint_share_premiums(population(spark, tables_dir))


def endpoint_ex_ulcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints.endpoint_ex_ulcc(population(spark, tables_dir))


def endpoint_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    pop = population(spark, tables_dir)
    attached = endpoints.with_endpoint_metrics(pop, pop, endpoints.ENDPOINT_KINDS)
    names = [n for k in endpoints.ENDPOINT_KINDS for n in endpoints.attached_names(k).values()]
    return attached.select(*KEY, "origin_metro", "dest_metro", *names)


# --- distance ----------------------------------------------------------------------


def _distance_rows(pop: DataFrame) -> DataFrame:
    rows = markets.with_metro_metrics(markets.with_market_metrics(markets.by_pair(pop)))
    return distance.with_distance_metrics(rows, DEFAULT_SETTINGS)


def distance_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance.distance_bucket(population(spark, tables_dir), DEFAULT_SETTINGS)


def distance_bucket_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance.distance_bucket_yields(population(spark, tables_dir), DEFAULT_SETTINGS)


def distance_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distance_rows(population(spark, tables_dir)).select(
        *KEY,
        "distance_bucket",
        "distance_yield_premium",
        "distance_total_yield_premium",
        "distance_flight_yield_premium",
        "market_distance_yield_premium",
        "market_distance_total_yield_premium",
        "market_distance_flight_yield_premium",
    )


def metro_distance_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = markets.metro_fares_yields(population(spark, tables_dir))
    return distance.with_metro_distance_bucket(pairs, DEFAULT_SETTINGS).select(
        "origin_metro", "dest_metro", "metro_distance", "metro_distance_bucket"
    )


def metro_bucket_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    pop = population(spark, tables_dir)
    pairs = distance.with_metro_distance_bucket(markets.metro_fares_yields(pop), DEFAULT_SETTINGS).select(
        "origin_metro", "dest_metro", "metro_distance_bucket"
    )
    rows = pop.join(pairs, on=list(markets.PAIR), how="inner")
    return distance.band_yields(rows, "metro_distance_bucket", "metro_bucket")


def metro_distance_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distance_rows(population(spark, tables_dir)).select(
        *KEY,
        "metro_distance_bucket",
        "metro_distance_yield_premium",
        "metro_distance_total_yield_premium",
        "metro_distance_flight_yield_premium",
        "metros_distance_yield_premium",
        "metros_distance_total_yield_premium",
        "metros_distance_flight_yield_premium",
    )


def origin_distance_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance.origin_distance_premium(population(spark, tables_dir), DEFAULT_SETTINGS)


def yield_miles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distance_rows(population(spark, tables_dir)).select(*KEY, "yield_miles")


def origin_average_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _distance_rows(population(spark, tables_dir))
    w = F.col("adj_pax_day") * F.col("nonstop_miles")
    return rows.groupBy("origin", "carrier").agg(
        ratio(F.sum(F.coalesce(w * F.col("origin_distance_premium"), F.lit(0.0))), F.sum(w)).alias(
            "origin_average_premium"
        )
    )


# --- pruning -----------------------------------------------------------------------


def row_volume_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pruning.first_round_steps(population(spark, tables_dir), DEFAULT_SETTINGS)["row_volume_floor"]


def market_volume_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pruning.first_round_steps(population(spark, tables_dir), DEFAULT_SETTINGS)["market_volume_floor"]


def metro_volume_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pruning.first_round_steps(population(spark, tables_dir), DEFAULT_SETTINGS)["metro_volume_floor"]


def share_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pruning.first_round_steps(population(spark, tables_dir), DEFAULT_SETTINGS)["share_floor"]


def prune_to_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job(spark, tables_dir).pruned_population.select(*BASE_COLUMNS)


def pruning_rounds_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pruning.pruning_rounds_trace(spark, job(spark, tables_dir).pruning_run)


def pruning_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pruning.pruning_outcomes(job(spark, tables_dir).pruning_run)


# --- pruned-population metrics -----------------------------------------------------


def pruned_market_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    pruned = job(spark, tables_dir).pruned_population
    return markets.with_market_metrics(markets.by_pair(pruned)).select(
        *KEY,
        "total_yield",
        "market_total_yield",
        "market_share",
        "market_total_fare_premium",
        "market_total_flight_premium",
    )


def pruned_metro_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    pruned = job(spark, tables_dir).pruned_population
    rows = markets.with_metro_metrics(markets.by_pair(pruned))
    rows = endpoints.with_endpoint_metrics(rows, pruned, ("origin_metro", "dest_metro"))
    return rows.select(
        *KEY,
        "carrier_metro_total_yield",
        "metro_total_yield",
        "metro_total_fare_premium",
        "metro_total_flight_premium",
        "origin_metro_total_yield",
        "dest_metro_total_yield",
    )


def pruned_origin_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    pruned = job(spark, tables_dir).pruned_population
    rows = endpoints.with_endpoint_metrics(pruned, pruned, ("origin", "origin_metro"))
    cols = [
        f"{k}_{c}"
        for k in ("origin", "origin_metro")
        for c in (
            "total_yield_premium",
            "flight_yield_premium",
            "ex_ulcc_total_yield_premium",
            "ex_ulcc_flight_yield_premium",
        )
    ]
    return rows.select(*KEY, *cols)


def pruned_distance_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _distance_rows(job(spark, tables_dir).pruned_population)
    return rows.select(
        *KEY,
        "bucket_total_yield",
        "distance_total_yield_premium",
        "distance_flight_yield_premium",
        "market_distance_total_yield_premium",
        "origin_distance_premium",
        "origin_average_premium",
        "metro_bucket_total_yield",
        "metro_distance_total_yield_premium",
        "metro_distance_flight_yield_premium",
        "metros_distance_total_yield_premium",
    )


# --- report ------------------------------------------------------------------------


def report_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = markets.with_metro_metrics(markets.by_pair(population(spark, tables_dir)))
    return report.report_thresholds(rows, DEFAULT_SETTINGS).select(*KEY, "metro_share", "pax_day", "metro_pax_day")


def full_population_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job(spark, tables_dir).floored(report.FULL).select(*report.enrichment_columns())


def pruned_population_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job(spark, tables_dir).floored(report.PRUNED).select(*report.enrichment_columns())


def two_population_blend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job(spark, tables_dir).blended


def report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.labelled(job(spark, tables_dir).blended)


def report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.report_order(job(spark, tables_dir).passing(report.FULL))


def report_row_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job(spark, tables_dir).row_set()


def report_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows that the supplement files added, removed or moved."""
    return restatement.report_restatement(
        tickets(spark, tables_dir), _table(spark, tables_dir, "ticket_files"), _table(spark, tables_dir, "carrier_profiles"),
        _table(spark, tables_dir, "metro_areas"), DEFAULT_SETTINGS,
    )


def market_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled, sorted report computed from the stored ticket table."""
    return job(spark, tables_dir).report


def run_population_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job(spark, tables_dir).population_counts()


REPORT_SINK_COLUMNS = {
    "report_position": ("Report position", "bigint"),
    "origin_metro": ("Origin metro", "string"),
    "dest_metro": ("Destination metro", "string"),
    "origin": ("Origin", "string"),
    "dest": ("Destination", "string"),
    "carrier": ("Carrier", "string"),
    "nonstop_miles": ("Nonstop miles", "double"),
}


def report_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ordered report rows as labelled CSV (twice, to show the overwrite) and read them back."""
    rows = report.report_order(job(spark, tables_dir).passing(report.FULL))
    labelled = rows.select(*[F.col(c).alias(label) for c, (label, _) in REPORT_SINK_COLUMNS.items()])
    path = scratch_path(spark, "report-csv")
    write_report_csv(labelled, path)
    write_report_csv(labelled, path)
    return read_report_csv(spark, path, REPORT_SINK_COLUMNS)


# --- flow check --------------------------------------------------------------------


def flow_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flow_pairs(prepare.valid_carriers(tickets(spark, tables_dir), DEFAULT_SETTINGS))


def flow_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flow_imbalance(flow_pairs(spark, tables_dir), DEFAULT_SETTINGS).select(
        "source_file", "airport_a", "airport_b", "diff", "pct_diff", "flagged"
    )


def flow_imbalance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flow_imbalance_summary(quality.flow_imbalance(flow_pairs(spark, tables_dir)))


def full_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric of every full-population row, before the report floors."""
    return enrich(population(spark, tables_dir), DEFAULT_SETTINGS)

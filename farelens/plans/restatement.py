"""What late deliveries change in the competition report.

Main files of a quarter make the first report; supplements follow months later.  Both
reports are run on the same totals, written once: the tickets are read a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import broadcast_if_small, materialize
from farelens.operators import markets, report
from farelens.operators.prepare import KEY, period_totals, row_fares
from farelens.plans.report_job import ReportJob
from farelens.settings import DEFAULT_SETTINGS, Settings

VALUES = ("pax_day", "metro_share", "total_fare_pax", "premium")


def report_values(job: ReportJob) -> DataFrame:
    """The report rows of a run: row key, traffic, metro share, fare and market fare premium.

    The premium comes from the pruned population and is NULL for rows without values there.
    A run without tickets has no report rows.
    """
    if job.totals.isEmpty():
        return job.spark.createDataFrame([], ", ".join(
            ["origin string, dest string, carrier string, nonstop_miles double", *(f"{v} double" for v in VALUES)]))
    rows = job.passing(report.FULL)
    rows = rows.select(*KEY, "pax_day", "metro_share", row_fares(rows)["total_fare_pax"].alias("total_fare_pax"))
    pruned = markets.with_metro_metrics(markets.with_market_metrics(markets.by_pair(job.pruned_population)))
    premiums = report.report_thresholds(pruned, job.settings).select(*KEY, F.col("market_total_fare_premium").alias("premium"))
    return rows.join(premiums, list(KEY), "left")


def report_restatement(
    tickets: DataFrame, ticket_files: DataFrame, carrier_profiles: DataFrame, metro_areas: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report rows before and after the supplement files, side by side.

    ``status`` is ``added``, ``removed`` or ``kept``; the values of a run in which the row
    is no report row are NULL.  Files that ``ticket_files`` lists with revision 0 are the
    main ones; each run has its own quarters, sums and pruning.
    """
    main = broadcast_if_small(ticket_files.where("revision = 0").select("source_file", F.lit(True).alias("main")).distinct())
    totals = materialize(period_totals(tickets.join(main, "source_file", "left"), "main"))
    before, after = (
        report_values(ReportJob(t, carrier_profiles, metro_areas, settings)).select(
            *KEY, F.lit(True).alias(f"in_{when}"), *[F.col(v).alias(f"{v}_{when}") for v in VALUES])
        for when, t in (("before", totals.where("main")), ("after", totals))
    )
    status = F.when(F.col("in_before").isNull(), "added").when(F.col("in_after").isNull(), "removed").otherwise("kept")
    return before.join(after, list(KEY), "full").select(
        *KEY, status.alias("status"), *[f"{v}_{when}" for v in VALUES for when in ("before", "after")])

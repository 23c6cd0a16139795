"""The report before and after late supplements, against the reference SQL of either run."""

from __future__ import annotations

import pandas as pd
import pytest

from farelens.operators import prepare, report
from farelens.plans import jobs
from farelens.plans.restatement import report_restatement
from tests.oracle import assert_same_rows, duckdb_frame

KEY = list(prepare.KEY)


def _expected_run(tables_dir: str, main_only: bool, when: str) -> pd.DataFrame:
    def frame(sql: str) -> pd.DataFrame:
        if main_only:
            sql = sql.replace("market_tickets", "main_tickets").replace(
                "WITH", "WITH main_tickets AS (SELECT t.* FROM market_tickets t JOIN ticket_files f USING (source_file) "
                "WHERE f.revision = 0),", 1)
        return duckdb_frame(sql, tables_dir)

    rows = frame(report.REPORT_THRESHOLDS_SQL)[[*KEY, "pax_day", "metro_share"]]
    rows = rows.merge(frame(prepare.CARRIER_FARES_YIELDS_SQL)[[*KEY, "total_fare_pax"]], on=KEY)
    has_values = frame(report.REPORT_ROW_SET_SQL).query("has_pruned_values")[KEY]
    premiums = frame(report.PRUNED_MARKET_PREMIUMS_SQL)[[*KEY, "market_total_fare_premium"]].merge(has_values, on=KEY)
    rows = rows.merge(premiums.rename(columns={"market_total_fare_premium": "premium"}), on=KEY, how="left")
    return rows.rename(columns={c: f"{c}_{when}" for c in rows.columns if c not in KEY})


def test_both_runs_match_their_reference(spark, odd_dir):
    actual = jobs.report_restatement(spark, odd_dir).toPandas()
    before, after = _expected_run(odd_dir, True, "before"), _expected_run(odd_dir, False, "after")
    expected = before.merge(after, on=KEY, how="outer", indicator="status")
    expected["status"] = expected["status"].map({"both": "kept", "left_only": "removed", "right_only": "added"}).astype(str)
    assert set(expected["status"]) == {"kept", "added"}
    assert_same_rows(actual, expected[list(actual.columns)])


@pytest.mark.parametrize("revision, statuses", [(0, {"kept"}), (1, {"added"})])
def test_only_main_files_or_only_supplements(spark, odd_dir, revision, statuses):
    files = spark.read.parquet(f"{odd_dir}/ticket_files.parquet").selectExpr("source_file", f"{revision} AS revision")
    lookups = [spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("carrier_profiles", "metro_areas")]
    got = report_restatement(jobs.tickets(spark, odd_dir), files, *lookups).toPandas()
    assert set(got["status"]) == statuses
    if revision == 0:
        for value in ("pax_day", "metro_share", "total_fare_pax", "premium"):
            pd.testing.assert_series_equal(got[f"{value}_before"], got[f"{value}_after"], check_names=False)

"""Streaks and trends against DuckDB, and reports on small written-out readings."""

from __future__ import annotations

import datetime as dt

import pytest

from platterstat.operators import  trends
from platterstat.plans import reports
from platterstat.sources.csv_export import read_csv_lines, write_csv
from platterstat.sources.raw import scan_raw_csv
from tests.compare import assert_same_rows, duckdb_rows, rows_of

DAY = dt.date(2025, 9, 1)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
@pytest.mark.parametrize("job, statement", [
    (reports.vault_failure_streaks, trends.VAULT_FAILURE_STREAKS_DUCKDB),
    (reports.model_failure_trend, trends.MODEL_FAILURE_TREND_DUCKDB)])
def test_trends(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of(job(spark, data_dir)), duckdb_rows(data_dir, statement)[1])


def test_empty_text_is_an_empty_csv_field(spark, tmp_path):
    path = write_csv(spark.createDataFrame([("", 1), ("a,b", 2)], "m string, n int").coalesce(1), f"{tmp_path}/out")
    assert [row[0] for row in read_csv_lines(spark, path).collect()] == [",1", '"a,b",2']


def test_wide_drop_keeps_its_last_columns(spark, tmp_path):
    (tmp_path / "dc01").mkdir()
    names = [*(f"extra{i}" for i in range(75)), "vault_id", "s9_power_on_hours"]
    (tmp_path / "dc01" / "drop.csv").write_text(",".join(names) + "\n" + ",".join(["x"] * 75 + ["7", "12"]) + "\n")
    row = scan_raw_csv(spark, f"{tmp_path}/*/*.csv").first()
    assert (row["line_no"], row["vault_id"], row["s9_power_on_hours"]) == (2, "7", "12")

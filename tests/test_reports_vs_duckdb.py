"""Each report job equals an independent DuckDB statement on the same tables."""

from __future__ import annotations

import pytest

from platterstat.plans import reports, reports_duckdb
from tests.compare import assert_same_rows, duckdb_rows, rows_of

CASES = [
    (reports.vault_daily_failures, reports_duckdb.VAULT_DAILY_FAILURES),
    (reports.vault_daily_failures_sql, reports_duckdb.VAULT_DAILY_FAILURES),
    (reports.top_failing_models, reports_duckdb.TOP_FAILING_MODELS),
    (reports.top_failing_models_sql, reports_duckdb.TOP_FAILING_MODELS),
    (reports.top_failing_vaults, reports_duckdb.TOP_FAILING_VAULTS),
    (reports.top_failing_vaults_sql, reports_duckdb.TOP_FAILING_VAULTS),
    (reports.top_vaults_with_models, reports_duckdb.TOP_VAULTS_WITH_MODELS),
    (reports.top_vaults_with_models_sql, reports_duckdb.TOP_VAULTS_WITH_MODELS),
    (reports.failed_drive_hours, reports_duckdb.FAILED_DRIVE_HOURS),
    (reports.failed_drive_hours_sql, reports_duckdb.FAILED_DRIVE_HOURS),
    (reports.non_failed_drive_hours, reports_duckdb.NON_FAILED_DRIVE_HOURS),
    (reports.non_failed_drive_hours_sql, reports_duckdb.NON_FAILED_DRIVE_HOURS),
    (reports.drive_hours_by_cohort, reports_duckdb.COHORT_HOURS),
    (reports.exact_cohort_hours_quartiles, reports_duckdb.COHORT_HOURS),
    (reports.normalize_drive_readings, reports_duckdb.NORMALIZED_READINGS),
    (reports.failure_readings, reports_duckdb.FAILURE_READINGS),
    (reports.count_by_day_vault_flag, reports_duckdb.COUNT_BY_DAY_VAULT_FLAG),
    (reports.failures_by_model, reports_duckdb.FAILURES_BY_MODEL),
    (reports.failures_by_vault, reports_duckdb.FAILURES_BY_VAULT),
    (reports.vault_model_failures, reports_duckdb.VAULT_MODEL_FAILURES),
    (reports.model_daily_failures, reports_duckdb.MODEL_DAILY_FAILURES),
    (reports.failed_models_by_vault, reports_duckdb.FAILED_MODELS_BY_VAULT),
    (reports.top_models_per_vault, reports_duckdb.TOP_MODELS_PER_VAULT),
    (reports.failure_count_rollup, reports_duckdb.FAILURE_COUNT_ROLLUP),
    (reports.vault_day_failure_histogram, reports_duckdb.VAULT_DAY_FAILURE_HISTOGRAM),
    (reports.model_failure_share, reports_duckdb.MODEL_FAILURE_SHARE),
    (reports.latest_readings, reports_duckdb.LATEST_READINGS),
    (reports.latest_date_by_drive, reports_duckdb.LATEST_DATE_BY_DRIVE),
    (reports.latest_reading_cohorts, reports_duckdb.LATEST_READING_COHORTS),
    (reports.vault_hours_summary, reports_duckdb.VAULT_HOURS_SUMMARY),
    (reports.hours_at_failure_by_model, reports_duckdb.HOURS_AT_FAILURE_BY_MODEL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, job, statement, folder):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    result = job(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, statement)
    assert result.columns == columns
    assert_same_rows(rows_of(result), expected)

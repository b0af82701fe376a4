"""Publishing jobs equal independent DuckDB statements on the same tables."""

from __future__ import annotations

import pytest

from platterstat.plans import publishing, publishing_duckdb
from tests.compare import assert_same_rows, duckdb_rows, rows_of
from tests.conftest import data_root

CASES = [
    (publishing.vault_daily_failure_keys, publishing_duckdb.VAULT_DAILY_FAILURE_KEYS),
    (publishing.top_vault_model_keys, publishing_duckdb.TOP_VAULT_MODEL_KEYS),
    (publishing.read_dashboard_panels, publishing_duckdb.READ_DASHBOARD_PANELS),
    (publishing.kv_stale_fields, publishing_duckdb.KV_STALE_FIELDS),
    (publishing.kv_upsert_model_counts, publishing_duckdb.KV_UPSERT_MODEL_COUNTS),
    (publishing.publish_vault_daily_failures, publishing_duckdb.PUBLISH_VAULT_DAILY_FAILURES),
    (publishing.publish_top_failing_models, publishing_duckdb.PUBLISH_TOP_FAILING_MODELS),
    (publishing.publish_top_vaults_with_models,
     publishing_duckdb.PUBLISH_TOP_VAULTS_WITH_MODELS),
    (publishing.kv_stats_record, publishing_duckdb.KV_STATS_RECORD),
    (publishing.publish_drive_hours, publishing_duckdb.PUBLISH_DRIVE_HOURS),
    (publishing.vault_daily_failures_csv_lines, publishing_duckdb.VAULT_DAILY_FAILURES_CSV_LINES),
    (publishing.top_models_csv_lines, publishing_duckdb.TOP_MODELS_CSV_LINES),
    (publishing.top_vaults_csv_lines, publishing_duckdb.TOP_VAULTS_CSV_LINES),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, job, statement, folder):
    data_dir = f"{data_root()}/{folder}"
    result = job(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, statement)
    assert result.columns == columns
    assert_same_rows(rows_of(result), expected)

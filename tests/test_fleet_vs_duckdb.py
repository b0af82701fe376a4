"""Fleet, history and raw-drop jobs equal independent DuckDB statements."""

from __future__ import annotations

import pytest

from platterstat.plans import fleet, fleet_duckdb, ingest, ingest_duckdb
from tests.compare import assert_same_rows, duckdb_rows, rows_of
from tests.conftest import data_root

CASES = [
    (fleet.daily_fleet_failures, fleet_duckdb.DAILY_FLEET_FAILURES),
    (fleet.model_failure_rates, fleet_duckdb.MODEL_FAILURE_RATES),
    (fleet.vault_failure_rates, fleet_duckdb.VAULT_FAILURE_RATES),
    (fleet.failure_hazard_by_age, fleet_duckdb.FAILURE_HAZARD_BY_AGE),
    (fleet.fleet_capacity_by_day, fleet_duckdb.FLEET_CAPACITY_BY_DAY),
    (fleet.vault_model_diversity, fleet_duckdb.VAULT_MODEL_DIVERSITY),
    (fleet.new_drives_by_day, fleet_duckdb.NEW_DRIVES_BY_DAY),
    (fleet.vault_rolling_failures_7d, fleet_duckdb.VAULT_ROLLING_FAILURES_7D),
    (fleet.drive_reporting_gaps, fleet_duckdb.DRIVE_REPORTING_GAPS),
    (fleet.drives_gone_silent, fleet_duckdb.DRIVES_GONE_SILENT),
    (fleet.drives_recovered_after_failure, fleet_duckdb.DRIVES_RECOVERED_AFTER_FAILURE),
    (fleet.duplicate_drive_days, fleet_duckdb.DUPLICATE_DRIVE_DAYS),
    (fleet.power_on_hours_regressions, fleet_duckdb.POWER_ON_HOURS_REGRESSIONS),
    (fleet.failed_drive_histories, fleet_duckdb.FAILED_DRIVE_HISTORIES),
    (fleet.wrapped_union_anomalies, fleet_duckdb.WRAPPED_UNION_ANOMALIES),
    (fleet.survival_by_model, fleet_duckdb.SURVIVAL_BY_MODEL),
    (ingest.ingest_raw_readings, ingest_duckdb.INGEST_RAW_READINGS),
    (ingest.late_raw_readings, ingest_duckdb.LATE_RAW_READINGS),
    (ingest.redelivered_raw_files, ingest_duckdb.REDELIVERED_RAW_FILES),
    (ingest.pod_slot_conflicts, ingest_duckdb.POD_SLOT_CONFLICTS),
    (ingest.reconcile_raw_with_typed, ingest_duckdb.RECONCILE_RAW_WITH_TYPED),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, job, statement, folder):
    data_dir = f"{data_root()}/{folder}"
    result = job(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, statement)
    assert result.columns == columns
    assert_same_rows(rows_of(result), expected)

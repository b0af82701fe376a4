"""Reports on invented edge-case readings: ties, NULL keys, repeats, recoveries."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from platterstat.operators import failures as fo
from platterstat.operators import hours as ho
from platterstat.operators import latest as lo
from platterstat.plans import sql_forms
from platterstat.sources.readings import flatten_readings
from tests.fixtures import sorted_rows, wrapped_readings

D = dt.date


@pytest.fixture(scope="module")
def readings(spark):
    return flatten_readings(wrapped_readings(spark))


def test_vault_daily_failures(spark, readings):
    want = [(D(2024, 3, 1), 10, 1, 2), (D(2024, 3, 1), 20, 1, 3), (D(2024, 3, 2), 30, 1, 4),
            (D(2024, 3, 3), None, 1, 2)]
    assert sorted_rows(fo.vault_daily_failures(readings)) == sorted(want, key=repr)
    assert sorted_rows(sql_forms.vault_daily_failures_sql(spark, readings)) == \
        sorted(want, key=repr)


def test_top_failing_models_breaks_ties_by_name(spark, readings):
    want = [("MX 100", 7), ("MY200", 4), ("MZ300", 4), ("MW400", 2), (None, 1)]
    assert [tuple(r) for r in fo.top_failing_models(readings).collect()] == want
    assert [tuple(r) for r in fo.top_failing_models(readings, 2).collect()] == want[:2]
    assert [tuple(r) for r in sql_forms.top_failing_models_sql(spark, readings).collect()] == want


def test_top_vaults_drop_null_vault_after_cut(spark, readings):
    full = [(40, 5, ["MX 100"]), (30, 4, ["MZ300"]), (10, 3, ["MX 100", "MY200"]),
            (20, 3, ["MY200"]), (50, 1, [])]
    got = [tuple(r) for r in fo.top_vaults_with_models(readings).collect()]
    assert got == full
    assert [tuple(r) for r in fo.top_vaults_with_models(readings, 3).collect()] == full[:3]
    # The NULL vault (2 failures) takes place 5 and is removed after the cut.
    assert [tuple(r) for r in fo.top_vaults_with_models(readings, 5).collect()] == full[:4]
    assert [tuple(r) for r in sql_forms.top_vaults_with_models_sql(spark, readings, 5)
            .collect()] == full[:4]


def test_cohort_hours(spark, readings):
    summary = {r["failure"]: tuple(r)[1:] for r in ho.drive_hours_by_cohort(readings).collect()}
    assert summary[1] == (100.0, 400.0, 800.0, 1200.0, 1500.0, 16)
    # Median 24 is an input value, not an interpolation between 24 and 524.
    assert summary[0] == (0.0, 0.0, 24.0, 524.0, 2000.0, 4)
    exact = {r["failure"]: tuple(r)[1:]
             for r in ho.exact_cohort_hours_quartiles(readings).collect()}
    assert exact == summary
    assert tuple(sql_forms.cohort_hours_sql(spark, readings, 1).first()) == summary[1]


def test_empty_cohort_keeps_its_row(spark, readings):
    vault60 = readings.where("vault_id = 60")
    rows = {r["failure"]: tuple(r)[1:] for r in ho.drive_hours_by_cohort(vault60).collect()}
    assert rows[1] == (None, None, None, None, None, 0)
    assert tuple(ho.failed_drive_hours(vault60).first()) == (None,) * 5 + (0,)


def test_latest_readings_keep_ties_and_skip_null_keys(readings):
    latest = lo.latest_readings(readings)
    serials = [r["serial_number"] for r in latest.collect()]
    assert serials.count("B1") == 2
    assert None not in serials and "G4" not in serials
    cohorts = {r["serial_number"]: r["cohort"] for r in lo.latest_reading_cohorts(readings)
               .collect()}
    assert cohorts["B2"] == "non_failed" and "G1" not in cohorts


def test_order_and_partitioning_do_not_change_results(spark, readings):
    shuffled = readings.repartition(7).sortWithinPartitions("s9_power_on_hours")
    for op in (fo.vault_daily_failures, fo.failures_by_vault, ho.exact_cohort_hours_quartiles):
        assert sorted_rows(op(shuffled)) == sorted_rows(op(readings))


def test_flat_input_gives_same_answers(spark, readings):
    with tempfile.TemporaryDirectory() as tmp:
        readings.write.parquet(f"{tmp}/flat")
        again = flatten_readings(spark.read.parquet(f"{tmp}/flat"))
        assert sorted_rows(fo.top_vaults_with_models(again)) == \
            sorted_rows(fo.top_vaults_with_models(readings))


def test_member1_only_reads_as_null(spark):
    df = spark.createDataFrame(
        [("2024-03-01T00:00:00.000000", "X1", "M", None, (None, "1"), (None, "n/a"),
          (float("nan"), None))],
        "date string, serial_number string, model string, "
        "capacity_bytes struct<member0: bigint, member1: string>, "
        "failure struct<member0: int, member1: string>, "
        "vault_id struct<member0: bigint, member1: string>, "
        "s9_power_on_hours struct<member0: double, member1: string>")
    row = flatten_readings(df).first()
    assert row["failure"] is None and row["vault_id"] is None
    assert row["capacity_bytes"] is None and row["s9_power_on_hours"] is None


def test_one_pass_summaries_match_separate_reports(spark, readings):
    for folder_readings in (readings, readings.where("vault_id IS NULL OR vault_id <> 40")):
        summaries = fo.failure_summaries(folder_readings)
        assert sorted_rows(fo.vault_daily_failures_from(summaries)) == \
            sorted_rows(fo.vault_daily_failures(folder_readings))
        assert [tuple(r) for r in fo.top_failing_models_from(summaries, 3).collect()] == \
            [tuple(r) for r in fo.top_failing_models(folder_readings, 3).collect()]
        assert [tuple(r) for r in fo.top_vaults_with_models_from(summaries, 5).collect()] == \
            [tuple(r) for r in fo.top_vaults_with_models(folder_readings, 5).collect()]

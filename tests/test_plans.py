"""Physical-plan checks: pushdown, pruning, single scans, no Python in batch reports."""

from __future__ import annotations

import os
import re

import pytest
from platterstat.plans import building_blocks, fleet, ingest, reports
from platterstat.plans.publishing import run_destination
from platterstat.sources import raw as raw_lines
from platterstat.sources.raw import distinct_lines, read_raw_lines
from platterstat.sources.versioned import VersionedTable
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("job", [reports.vault_daily_failures, reports.top_failing_models,
                                 reports.top_vaults_with_models, reports.failure_readings])
def test_failure_filter_reaches_the_scan(spark, folder, job):
    plan = plan_of(job(spark, folder))
    assert "EqualTo(failure.member0,1)" in plan
    # Only member0 of the wrapped columns is read.
    assert "member1" not in plan


@pytest.mark.parametrize("job", [
    reports.vault_daily_failures, reports.top_vaults_with_models, reports.drive_hours_by_cohort,
    reports.exact_cohort_hours_quartiles, reports.latest_readings, fleet.survival_by_model,
    fleet.model_failure_rates, fleet.failure_hazard_by_age, ingest.raw_readings_quality_report,
    ingest.quarantine_raw_readings])
def test_no_python_in_batch_reports(spark, folder, job):
    plan = plan_of(job(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "PythonUDF"):
        assert marker not in plan


@pytest.mark.parametrize("job", [reports.top_vaults_with_models, reports.vault_daily_failures])
def test_single_scan(spark, folder, job):
    plan = plan_of(job(spark, folder))
    assert plan.count("FileScan parquet") == 1


def test_cohort_summary_second_scan_reads_two_columns(spark, folder):
    plan = plan_of(reports.drive_hours_by_cohort(spark, folder))
    assert plan.count("FileScan parquet") == 2
    assert "ReadSchema: struct<date:string,serial_number:string>" in plan


def test_latest_readings_aggregate_then_semi_join(spark, folder):
    plan = plan_of(reports.latest_readings(spark, folder))
    assert "LeftSemi" in plan and "partial_max" in plan
    assert "Window" not in plan


def test_top_k_is_a_take_ordered(spark, folder):
    plan = plan_of(reports.top_failing_models(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_lines_are_shuffled_before_copies_are_looked_for(spark, folder):
    plan = plan_of(distinct_lines(read_raw_lines(spark, folder)))
    assert "Aggregate" in plan
    # Below the shuffle, a task would hold every line of its input split in memory.
    assert "Aggregate" not in plan.rsplit("Exchange", 1)[1]


@pytest.fixture
def lines_per_task(monkeypatch):
    """A small number of lines for each task, so that a small table needs many."""
    monkeypatch.setattr(raw_lines, "LINES_PER_TASK", 1000)
    return 1000


@pytest.mark.parametrize("job", [building_blocks.ingest_failure_table, building_blocks.ingest_hours_table])
def test_more_lines_get_more_tasks_not_larger_ones(spark, folder, lines_per_task, job):
    # Each task writes one file.
    assert len(job(spark, folder).inputFiles()) >= read_raw_lines(spark, folder).count() / lines_per_task


def test_dashboard_refresh_types_more_lines_in_more_tasks(spark, folder, lines_per_task):
    dest = run_destination(spark, folder, "refresh")
    typed = VersionedTable(spark, f"{dest.run_dir}/typed_readings")
    raw = read_raw_lines(spark, folder)
    ingest.refresh_dashboard(raw, typed, dest)
    assert len(typed.read().inputFiles()) >= raw.count() / lines_per_task


@pytest.mark.parametrize("job", [ingest.model_name_variants, ingest.raw_readings_quality_report])
def test_more_lines_are_compared_in_more_tasks(spark, folder, lines_per_task, job):
    tasks = re.search(r"hashpartitioning\(file_name#\d+, line_no#\d+L, (\d+)\)", plan_of(job(spark, folder)))
    assert int(tasks[1]) >= read_raw_lines(spark, folder).count() / lines_per_task


@pytest.fixture
def few_tasks(monkeypatch):
    """A number of lines for each task with which the table needs fewer tasks than
    the session has shuffle partitions."""
    monkeypatch.setattr(raw_lines, "LINES_PER_TASK", 5000)
    return 5000


@pytest.mark.parametrize("job", [building_blocks.ingest_hours_table])
def test_small_partitions_are_not_joined_into_large_tasks(spark, folder, few_tasks, job):
    # Each task writes one file.
    assert len(job(spark, folder).inputFiles()) >= read_raw_lines(spark, folder).count() / few_tasks


def test_dashboard_refresh_joins_no_small_partitions_into_large_tasks(spark, folder, few_tasks):
    dest = run_destination(spark, folder, "refresh")
    typed = VersionedTable(spark, f"{dest.run_dir}/typed_readings")
    raw = read_raw_lines(spark, folder)
    ingest.refresh_dashboard(raw, typed, dest)
    assert len(typed.read().inputFiles()) >= raw.count() / few_tasks


@pytest.mark.parametrize("job", [ingest.model_name_variants, ingest.raw_readings_quality_report])
def test_lines_are_compared_in_a_given_number_of_tasks(spark, folder, few_tasks, job):
    # Adaptive execution joins no partitions whose number is given.
    tasks = re.search(r"hashpartitioning\(file_name#\d+, line_no#\d+L, (\d+)\), REPARTITION_BY_NUM", plan_of(job(spark, folder)))
    assert tasks and int(tasks[1]) >= read_raw_lines(spark, folder).count() / few_tasks


def test_lines_are_not_sorted_for_the_shuffle(spark, folder, monkeypatch):
    monkeypatch.setattr(raw_lines, "LINES_PER_TASK", 100)
    tasks = re.search(r"hashpartitioning\(file_name#\d+, line_no#\d+L, (\d+)\)", plan_of(distinct_lines(read_raw_lines(spark, folder))))
    # With more partitions, Spark sorts each input split in memory before it writes it.
    assert int(tasks[1]) == 200


def test_model_variants_shuffle_only_the_model_of_each_line(spark, folder):
    plan = plan_of(ingest.model_name_variants(spark, folder))
    assert "model" in plan and "serial_number" not in plan


def test_quality_report_shuffles_no_texts_of_the_lines(spark, folder):
    plan = plan_of(ingest.raw_readings_quality_report(spark, folder))
    shuffled = plan.rsplit("Exchange", 1)[0]
    assert "nulls#" in shuffled and "serial_number#" not in shuffled


def test_silent_drives_are_not_grouped_by_day(spark, folder):
    plan = plan_of(fleet.drives_gone_silent(spark, folder))
    groupings = [line.split("functions=")[0] for line in plan.splitlines() if "Aggregate(" in line]
    assert groupings and not any("date#" in keys for keys in groupings)

"""CSV exports and hash-store upserts on invented edge-case readings."""

from __future__ import annotations

import tempfile

import pytest

from platterstat.plans import publishing
from platterstat.sources.csv_export import read_csv_lines, write_csv
from platterstat.sources.kvstore import KVStore
from platterstat.sources.readings import flatten_readings
from tests.fixtures import EDGE_READINGS, EDGE_STORE, wrapped_readings, write_tables


@pytest.fixture(scope="module")
def folder(spark):
    tmp = tempfile.mkdtemp(prefix="run-")
    return write_tables(spark, tmp, wrapped_readings(spark))


def fields(df):
    return {r["field"]: r["value"] for r in df.collect()}


def test_query1_fields_spell_null_vault_as_none(spark, folder):
    got = fields(publishing.publish_vault_daily_failures(spark, folder))
    assert got["2024-03-01_10_1"] == "2"
    assert got["2024-03-03_None_1"] == "2"
    # A stale field from an earlier day stays untouched.
    assert got["2024-02-01_10_1"] == "3"


def test_query2a_upsert_keeps_old_fields(spark, folder):
    got = fields(publishing.publish_top_failing_models(spark, folder))
    assert got["MX 100"] == "7" and got["None"] == "1" and got["OLD MODEL"] == "4"


def test_query2b_fields_join_sorted_models(spark, folder):
    got = fields(publishing.publish_top_vaults_with_models(spark, folder))
    assert got["10_MX 100_MY200"] == "3"
    assert got["50_"] == "1"
    assert got["99_"] == "2"


def test_stats_hashes(spark, folder):
    rows = {(r["hash"], r["field"]): r["value"]
            for r in publishing.publish_drive_hours(spark, folder).collect()}
    assert len(rows) == 12
    assert rows[("failed_stats", "min_hours")] == "100.0"
    assert rows[("failed_stats", "total_events")] == "16"
    assert rows[("non_failed_stats", "median_hours")] == "24.0"


def test_empty_statistic_is_empty_text(spark):
    readings = flatten_readings(wrapped_readings(spark)).where("vault_id = 60")
    from platterstat.operators import hours, publish
    entries = {(r["hash"], r["field"]): r["value"]
               for r in publish.stats_entries(hours.drive_hours_by_cohort(readings)).collect()}
    assert entries[("failed_stats", "min_hours")] == ""
    assert entries[("failed_stats", "total_events")] == "0"


def test_publishing_twice_equals_once(spark):
    tmp = tempfile.mkdtemp(prefix="run-")
    store = KVStore(spark, f"{tmp}/store").seed_if_empty(
        spark.createDataFrame(EDGE_STORE, "hash string, field string, value string"))
    readings = flatten_readings(wrapped_readings(spark))
    dest = publishing.Destination(spark, f"{tmp}/exports", store)
    once = sorted(tuple(r) for r in publishing.publish_top_failing_models_to(readings, dest)
                  .collect())
    twice = sorted(tuple(r) for r in publishing.publish_top_failing_models_to(readings, dest)
                   .collect())
    assert once == twice
    # A smaller k rewrites the CSV but keeps every earlier hash field.
    publishing.publish_top_failing_models_to(readings, dest, k=2)
    assert len(store.read().where("hash = 'query2a'").collect()) == len(once)
    latest_csv = publishing.VersionedTable(spark, f"{tmp}/exports/query2_1")
    lines = read_csv_lines(spark, latest_csv.part_path(latest_csv.current(), "csv")).collect()
    assert sorted(r["line"] for r in lines) == ["MX 100,7", "MY200,4"]


def test_other_hashes_survive_a_refresh(spark, folder):
    store = {(r["hash"], r["field"]): r["value"]
             for r in publishing.kv_upsert_model_counts(spark, folder).collect()}
    assert store[("panel_meta", "title")] == " Fleet – view "
    assert store[("query2a", "MW400")] == "2"


def test_csv_quoting(spark):
    tmp = tempfile.mkdtemp(prefix="run-")
    # Invented model names that need quoting.
    df = spark.createDataFrame([('MQ,1', 3), ('say "hi"', 2), (' padded ', 1), (None, 5)],
                               "model string, count bigint")
    lines = sorted(r["line"] for r in read_csv_lines(spark, write_csv(df, f"{tmp}/out"))
                   .collect())
    assert lines == sorted([' padded ,1', ',5', '"MQ,1",3', '"say ""hi""",2'])


def test_csv_lines_jobs(spark, folder):
    q1 = sorted(r["line"] for r in
                publishing.vault_daily_failures_csv_lines(spark, folder).collect())
    assert "2024-03-01T00:00:00.000000,10,1,2" in q1
    assert ",,1,2" not in q1 and "2024-03-03T00:00:00.000000,,1,2" in q1
    q2b = sorted(r["line"] for r in publishing.top_vaults_csv_lines(spark, folder).collect())
    assert '10,3,"MX 100,MY200"' in q2b and "50,1," in q2b


def test_stale_fields(spark, folder):
    stale = {(r["hash"], r["field"]) for r in publishing.kv_stale_fields(spark, folder)
             .collect()}
    assert ("query1", "2024-02-01_10_1") in stale
    assert ("query2a", "OLD MODEL") in stale and ("query2b", "99_") in stale
    assert ("query2a", "MX 100") not in stale
    assert len(EDGE_READINGS) == 27


def test_refresh_equals_separate_reports(spark):
    import os

    from platterstat.operators import failures, hours, publish
    from platterstat.plans import ingest
    from platterstat.sources.kvstore import upsert_entries
    from platterstat.sources.readings import READING_COLUMNS
    from platterstat.sources.tables import read_table
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.01")
    store = ingest.refresh_fleet_dashboard(spark, folder)
    typed = ingest.ingest_raw_readings(spark, folder).select(*READING_COLUMNS)
    entries = (publish.query1_entries(failures.vault_daily_failures(typed))
               .unionByName(publish.query2a_entries(failures.top_failing_models(typed)))
               .unionByName(publish.query2b_entries(failures.top_vaults_with_models(typed)))
               .unionByName(publish.stats_entries(hours.drive_hours_by_cohort(typed))))
    expected = upsert_entries(read_table(spark, folder, "kv_entries"), entries)
    assert sorted(map(tuple, store.collect())) == sorted(map(tuple, expected.collect()))

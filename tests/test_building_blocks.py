"""Every building block on a few made-up rows, with the results written out."""

from __future__ import annotations

import datetime as dt

import pytest
from platterstat.plans import building_blocks as bb
from platterstat.plans import reports
from platterstat.sources.raw import RAW_SCHEMA
from tests.compare import assert_same_rows, rows_of
from tests.fixtures import wrapped_readings, write_tables

ONE, TWO = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
# (day, serial, model, flag, vault, hours)
READINGS = [("2024-03-01", "A", "M1", 1, 10, 5.0), ("2024-03-01", "B", "M1", 1, 10, 7.0),
            ("2024-03-02", "A", "M2", 0, 10, 6.0), ("2024-03-02", "C", "M2", 1, 20, None),
            ("2024-03-02", "C", "M2", 1, 20, None), (None, "D", None, None, None, 1.0)]
# (file, line, date, serial, model, capacity, flag, datacenter, vault, pod, slot, sectors, hours, degrees)
LINES = [("d.csv", 2, "2024-03-01T00:00", "A", "M1", "9", "1", "x", "10", "1", "2", "0", "5", "30"),
         ("d.csv", 2, "2024-03-01T00:00", "A", "M1", "9", "1", "x", "10", "1", "2", "0", "5", "30"),
         ("d.csv", 3, "soon", "B", None, "9", "yes", "x", "1.0", "1", "2", "0", "NaN", "30")]
SIZE = 4000000000000

EXPECTED = {
    bb.ingest_failure_table: [(ONE, 10, 1, "M1"), (None, None, None, None)],
    bb.ingest_hours_table: [(ONE, "A", 1, 5.0), (None, "B", None, None)],
    bb.sql_over_views: [("M1", 2), ("M2", 2)],
    bb.scan_kv_hash: [("MX 100", "1"), ("OLD MODEL", "4")],
    bb.project_rename: [(ONE, 10, 1, "M1"), (ONE, 10, 1, "M1"), (TWO, 10, 0, "M2"), (TWO, 20, 1, "M2"),
                        (TWO, 20, 1, "M2"), (None, None, None, None)],
    bb.derive_column: [(ONE, "A", "M1", SIZE, 1, 10, 5.0, 5.0), (ONE, "B", "M1", SIZE, 1, 10, 7.0, 7.0),
                       (TWO, "A", "M2", SIZE, 0, 10, 6.0, 6.0), (TWO, "C", "M2", SIZE, 1, 20, None, None),
                       (TWO, "C", "M2", SIZE, 1, 20, None, None), (None, "D", None, SIZE, None, None, 1.0, 1.0)],
    bb.split_cohorts: [(ONE, "A", "M1", SIZE, 1, 10, 5.0, "failed"), (ONE, "B", "M1", SIZE, 1, 10, 7.0, "failed"),
                       (TWO, "A", "M2", SIZE, 0, 10, 6.0, "non_failed"),
                       (TWO, "C", "M2", SIZE, 1, 20, None, "failed"), (TWO, "C", "M2", SIZE, 1, 20, None, "failed")],
    bb.having_group_key: [(ONE, 10, 1, 2), (TWO, 20, 1, 2)],
    bb.hours_min_max: [(0, 6.0, 6.0), (1, 7.0, 7.0)],
    bb.hours_quartiles: [(0, 6.0, 6.0, 6.0), (1, 7.0, 7.0, 7.0)],
    bb.sort_by_date: [(ONE, 10, 1, 2, 1), (TWO, 20, 1, 2, 2)],
    bb.sort_by_count_desc: [("M1", 2, 1), ("M2", 2, 2)],
    bb.join_model_list: [(10, 2, "M1"), (20, 2, "M2")],
    bb.day_from_iso_string: [("2024-03-01T00:00:00.000000", ONE, "2024-03-01T00:00:00.000000"),
                             ("2024-03-02T00:00:00.000000", TWO, "2024-03-02T00:00:00.000000"), (None, None, None)],
    reports.row_count: [(6,)],
    reports.unwrap_union_field: [(SIZE, 1, 10, 5.0), (SIZE, 1, 10, 7.0), (SIZE, 0, 10, 6.0), (SIZE, 1, 20, None),
                                 (SIZE, 1, 20, None), (SIZE, None, None, 1.0)],
    reports.adhoc_sql_over_readings: [("M1", ONE, 2, 2), ("M2", TWO, 3, 2), (None, None, 1, 0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    found = write_tables(spark, str(tmp_path_factory.mktemp("tables")), wrapped_readings(spark, READINGS))
    spark.createDataFrame(LINES, RAW_SCHEMA).coalesce(1).write.parquet(f"{found}/raw_readings.parquet")
    return found


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_results(spark, folder, job):
    assert_same_rows(rows_of(job(spark, folder)), EXPECTED[job])


def test_stored_readings_stay_wrapped(spark, folder):
    stored = bb.scan_stored_readings(spark, folder)
    assert stored.count() == len(READINGS)
    row = stored.where("serial_number = 'B'").first()
    assert (row.date, row.failure.member0, row.failure.member1) == ("2024-03-01T00:00:00.000000", 1, None)

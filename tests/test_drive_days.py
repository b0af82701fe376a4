"""Clean drive days, locations, incidents, risks and lasting runs against rows written by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal, getcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from platterstat.operators.drive_days import clean_drive_days, drive_location_history
from platterstat.operators.failure_risk import ATTRIBUTES, drive_days, fit_risk_model, judged_days, score_drives
from platterstat.operators.incidents import poisson_at_least, vault_failure_incidents
from platterstat.plans.nightly import FleetHistory, run_drop_days
from platterstat.sources.raw import RAW_SCHEMA
from platterstat.sources.versioned import VersionedTable

READINGS = ("date date, serial_number string, model string, capacity_bytes bigint, failure int, vault_id bigint, "
            "s9_power_on_hours double")


def day(number: int) -> dt.date:
    return dt.date(2025, 9, number)


def raw_lines(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(name) for name in RAW_SCHEMA.names) for row in rows], RAW_SCHEMA)


def test_repeats_are_resolved_and_gaps_filled(spark):
    rows = [(day(1), "A", None, None, 0, None, None), (day(2), "A", "M1", -1, 0, 7, 5.0), (day(2), "A", "M2", 100, 1, None, 4.0),
            (day(3), "A", None, 200, None, None, None), (day(5), "A", None, None, 0, 8, None), (day(1), "B", None, -1, 0, None, None),
            (None, "A", "M9", 1, 1, 1, 1.0), (day(1), None, "M9", 1, 1, 1, 1.0)]
    for table in (rows, rows + rows[::-1]):
        found = clean_drive_days(spark.createDataFrame(table, READINGS)).orderBy("serial_number", "date").collect()
        assert [tuple(row) for row in found] == [
            (day(1), "A", "M2", 100, 0, 7, None), (day(2), "A", "M2", 100, 1, 7, 5.0), (day(3), "A", "M2", 200, None, 7, None),
            (day(5), "A", "M2", 200, 0, 8, None), (day(1), "B", None, None, 0, None, None)]


def test_drive_that_returns_to_a_slot_gets_a_new_stay(spark):
    def line(file_day, number, date, serial, slot, vault="10"):
        return {"file_name": f"dc01/drive_stats_2025-09-{file_day:02}.csv", "line_no": number, "date": date, "serial_number": serial,
                "datacenter": "dc01", "vault_id": vault, "pod_id": "2", "pod_slot_num": slot}

    raw = raw_lines(spark, [
        line(1, 2, "2025-09-01T00:00:00", "A", "1"), line(2, 2, "2025-09-02", " A ", "1"), line(3, 2, "2025-09-03", "A", "5"),
        line(4, 2, "2025-09-04", "A", "5", "n/a"), line(5, 2, "2025-09-05", "A", "5"), line(6, 2, "2025-09-06", "A", "1"),
        # A later drop corrects the first day; of one drop, the later line counts.
        line(2, 9, "2025-09-01", "B", "7"), line(1, 3, "2025-09-01", "B", "3"), line(2, 8, "2025-09-01", "B", "6"),
        line(1, 4, "bad", "C", "1"), line(1, 5, "2025-09-01", " ", "1")])
    found = drive_location_history(raw.union(raw)).orderBy("serial_number", "first_day").collect()
    assert [(row["serial_number"], row["pod_slot_num"], row["first_day"], row["last_day"], row["is_latest"]) for row in found] == [
        ("A", 1, day(1), day(2), False), ("A", 5, day(3), day(5), False), ("A", 1, day(6), day(6), True),
        ("B", 7, day(1), day(1), True)]


@pytest.mark.parametrize("n, mean", [(1, 0.01), (3, 2.5), (2, 40.0), (60, 0.5), (70, 1.5), (500, 480.0), (480, 500.0), (1, 1e-12)])
def test_chances_keep_their_digits(n, mean):
    getcontext().prec = 400
    exact, term = Decimal(0), Decimal(1)
    for k in range(n + 1500):
        if k >= n:
            exact += term
        term = term * Decimal(mean) / (k + 1)
    exact *= (-Decimal(mean)).exp()
    assert poisson_at_least(n, mean) == pytest.approx(float(exact), rel=1e-11)


def test_incidents_count_each_drive_once(spark):
    rows = [(day(1), f"S{i}", "M", 1, int(i < 2), 1, 1.0) for i in range(4)] * 2 + [(day(1), f"T{i}", "M", 1, None, 2, 1.0) for i in range(6)]
    rows += [(day(1), None, "M", 1, 1, 1, 1.0), (None, "S", "M", 1, 1, 1, 1.0), (day(1), "S", "M", 1, 1, None, 1.0)]
    (found,) = vault_failure_incidents(spark.createDataFrame(rows, READINGS)).collect()
    assert tuple(found)[:4] == (day(1), 1, 4, 2) and found["expected"] == pytest.approx(0.8)
    assert found["chance"] == pytest.approx(1 - np.exp(-0.8) * 1.8)


def test_risks_agree_with_another_solver(spark):
    draw = np.random.default_rng(3)
    typed = []
    for i in range(120):
        bad = i % 4 == 0
        last = int(draw.integers(4, 21)) if bad else 20
        for number in range(1, last + 1):
            values = (int(draw.poisson(30 if bad else 3)), float(draw.integers(10, 9000)), None if number == 3 else 30)
            typed.append((f"S{i}", day(number), int(bad and number == last), *values))
    table = spark.createDataFrame(typed, f"serial_number string, date date, failure int, {ATTRIBUTES[0]} long, {ATTRIBUTES[1]} double, {ATTRIBUTES[2]} int")
    days, models = drive_days(table), VersionedTable(spark, tempfile.mkdtemp(prefix="run-") + "/models")
    fit_risk_model(judged_days(days), models)
    found = {row["serial_number"]: row["risk"] for row in score_drives(days, models).collect()}

    fails = {serial: date for serial, date, failed, *_ in typed if failed}
    rows = [row for row in typed if not row[2] and row[1] <= day(13)]
    known = np.array([[np.nan if value is None else np.log1p(value) for value in row[3:]] for row in rows])
    mean, deviation = np.nanmean(known, axis=0), np.nanstd(known, axis=0)

    def features(values):
        return np.nan_to_num((values - mean) / np.where(deviation > 1e-12, deviation, np.inf))

    x = np.hstack([np.ones((len(rows), 1)), features(known)])
    y = np.array([row[0] in fails and 0 < (fails[row[0]] - row[1]).days <= 7 for row in rows], float)
    weights, penalty = np.zeros(4), np.diag([0, 2e-4, 2e-4, 2e-4])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + penalty, x.T @ (p - y) / len(y) + penalty @ weights)
    latest = {row[0]: row for row in typed}
    expected = {serial: 1 / (1 + np.exp(-np.append(1, features(np.array([np.log1p(v) for v in row[3:]]))) @ weights))
                for serial, row in latest.items() if not row[2]}
    assert found == pytest.approx(expected, rel=1e-4)


def test_without_failures_the_risk_is_zero(spark):
    typed = spark.range(1, 20).select(F.lit("A").alias("serial_number"), F.expr("date_add(DATE '2025-09-01', CAST(id AS INT))").alias("date"),
                                      F.lit(0).alias("failure"), *(F.lit(1).alias(name) for name in ATTRIBUTES))
    days, models = drive_days(typed), VersionedTable(spark, tempfile.mkdtemp(prefix="run-") + "/models")
    fit_risk_model(judged_days(days), models)
    assert [tuple(row) for row in score_drives(days, models).collect()] == [("A", day(20), 0.0)]


def test_second_session_builds_on_the_first(spark):
    def failures(file_day, model, count):
        name = f"dc01/drive_stats_2025-09-{file_day:02}.csv" if file_day else "dc01/undated.csv"
        return [{"file_name": name, "line_no": i, "date": f"2025-09-{file_day or 1:02}", "serial_number": f"{model}{i}", "model": model,
                 "failure": "1", "vault_id": "7", "s9_power_on_hours": "10"} for i in range(2, count + 2)]

    root = tempfile.mkdtemp(prefix="run-")
    first = FleetHistory(spark, root)
    first.destination.store.seed_if_empty(spark.createDataFrame([("other", "x", "kept"), ("query2a", "OLD", "9")], "hash string, field string, value string"))
    run_drop_days(raw_lines(spark, failures(None, "M0", 1) + failures(1, "M1", 2)), first, k=1, counts=[3])
    second = raw_lines(spark, failures(2, "M2", 4))
    for _ in range(2):  # repeating the last run changes nothing
        run_drop_days(second, FleetHistory(spark.newSession(), root), k=1, counts=[3])
        store = {(row["hash"], row["field"]): row["value"] for row in FleetHistory(spark, root).destination.store.read().collect()}
        panels = {key: value for key, value in store.items() if not key[0].endswith("stats")}
        assert panels == {("other", "x"): "kept", ("query2a", "OLD"): "9", ("query2a", "M1"): "2", ("query2a", "M2"): "4",
                          ("query1", "2025-09-01_7_1"): "3", ("query2b", "7_M0_M1"): "3", ("query2b", "7_M0_M1_M2"): "7"}
        assert FleetHistory(spark, root).readings().count() == 7

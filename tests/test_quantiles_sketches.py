"""Quantiles, sketches and the incremental table against brute force."""

from __future__ import annotations

import math
import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from platterstat.operators import sketches
from platterstat.operators.positions import with_position
from platterstat.operators.quantiles import exact_nearest_rank, nearest_rank_position
from platterstat.plans.incremental import VaultDailyFailureTable, batch_counts
from platterstat.sources.readings import read_readings
from tests.conftest import data_root


def test_exact_nearest_rank_matches_sorting(spark):
    rng = random.Random(7)
    # A heavy group, small groups, ties, and a group with only NULL values.
    rows = [("heavy", float(rng.randint(0, 500))) for _ in range(5000)]
    rows += [(f"g{i}", float(rng.randint(0, 9))) for i in range(40) for _ in range(i + 1)]
    rows += [("empty", None), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = (0.25, 0.5, 0.75, 1.0)
    names = ("p25", "p50", "p75", "p100")
    got = {r["k"]: tuple(r[n] for n in names)
           for r in exact_nearest_rank(df, ["k"], "v", probs, names, partitions=7).collect()}
    groups = defaultdict(list)
    for k, v in rows:
        if v is not None:
            groups[k].append(v)
    want = {k: tuple(sorted(vs)[nearest_rank_position(p, len(vs)) - 1] for p in probs)
            for k, vs in groups.items()}
    assert got == want


@pytest.fixture(scope="module")
def readings(spark):
    return read_readings(spark, os.path.join(data_root(), "sf0.01"))


def test_approx_distinct_within_bound(readings):
    exact = {r["model"]: r["n"] for r in readings.where("serial_number IS NOT NULL")
             .groupBy("model").agg(F.count_distinct("serial_number").alias("n")).collect()}
    for r in sketches.approx_distinct_drives_by_model(readings).collect():
        n = exact[r["model"]]
        assert abs(r["drives"] - n) <= 0.06 * n + (1 if n <= 50 else 0)


def test_approx_quartiles_rank_error(readings):
    from platterstat.operators.latest import latest_readings
    latest = latest_readings(readings).where("model IS NOT NULL")
    values = defaultdict(list)
    for r in latest.select("model", "s9_power_on_hours").collect():
        if r[1] is not None:
            values[r[0]].append(r[1])
    for r in sketches.approx_hours_quartiles_by_model(readings).collect():
        vs = sorted(values[r["model"]])
        n = len(vs)
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            if n == 0:
                assert r[name] is None
                continue
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= n / 10000 + 1e-9


def test_frequent_models_bounds(readings):
    rows = readings.select("model").collect()
    total = len(rows)
    exact = Counter(r[0] for r in rows if r[0] is not None)
    got = {r["model"]: r["count"] for r in sketches.frequent_models_sketch(readings).collect()}
    for model, f in exact.items():
        if f >= 0.05 * total:
            assert model in got
        if f < 0.04 * total:
            assert model not in got
    for model, c in got.items():
        assert exact[model] - 0.01 * total <= c <= exact[model]


def test_incremental_batches_equal_one_pass(spark, readings):
    root = tempfile.mkdtemp(prefix="run-")
    table = VaultDailyFailureTable(spark, f"{root}/vault_days")
    parts = readings.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts):
        assert table.apply(part, f"batch-{i}")
    assert not table.apply(parts[1], "batch-1")
    got = sorted(tuple(r) for r in table.counts().collect())
    want = sorted(tuple(r) for r in batch_counts(readings).collect())
    assert got == want


def test_approx_drives_by_vault_day_within_bound(readings):
    usable = readings.where("serial_number IS NOT NULL AND vault_id IS NOT NULL "
                            "AND date IS NOT NULL")
    exact = {(r[0], r[1]): r[2] for r in usable.groupBy("date", "vault_id")
             .agg(F.count_distinct("serial_number")).collect()}
    got = {(r["date"], r["vault_id"]): r["drives"]
           for r in sketches.approx_drives_by_vault_day(readings).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.15 * n + (1 if n <= 50 else 0)


def test_exact_percentiles_of_a_value_that_holds_most_rows(spark):
    rows = [(None, 5.0)] * 3000 + [(None, float(i)) for i in range(10)] + [(1, 2.0)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(4)
    got = exact_nearest_rank(df, ["k"], "v", (0.001, 0.5, 1.0), ("low", "mid", "top"))
    assert sorted(map(tuple, got.collect()), key=repr) == [(1, 2.0, 2.0, 2.0), (None, 3.0, 5.0, 9.0)]


def test_positions_run_through_all_tasks(spark):
    days = [None, *range(500)]
    rows = spark.createDataFrame([(d,) for d in days], "day int").repartition(5)
    got = with_position(rows, F.col("day").asc_nulls_last()).collect()
    assert {r["day"]: r["position"] for r in got} == {**{d: d + 1 for d in range(500)}, None: 501}
    assert with_position(rows.where("day < 0"), F.col("day")).count() == 0

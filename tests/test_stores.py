"""The table kept by day, and entries sent to a hash server."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from platterstat.sources.day_table import DayTable
from platterstat.sources.hash_writer import write_entries
from platterstat.sources.readings import READING_COLUMNS


def rows_of(df):
    return sorted(map(tuple, df.select(*READING_COLUMNS).collect()), key=repr)


def test_day_table_without_rows_or_with_an_unfinished_write(spark):
    root = tempfile.mkdtemp(prefix="run-")
    store = DayTable(spark, root)
    assert store.read() is None
    rows = spark.createDataFrame([(date(2024, 5, 1), 1), (None, 2)], "date date, n int")
    store.write(rows)
    os.makedirs(f"{root}/version=2/date=2024-05-01")  # left by a write that died
    store.write(rows.where("date IS NULL").withColumn("n", F.lit(3)))
    assert sorted((r["n"], r["date"]) for r in store.read().collect()) == [(1, date(2024, 5, 1)), (3, None)]
    assert [r["n"] for r in store.read([None]).collect()] == [3]
    assert store.read([date(2024, 5, 2)]) is None


class FileHashServer:
    """A stand-in for a hash server that keeps its hashes in one file."""

    def __init__(self, root):
        self.root, self.hashes = Path(root), Path(root) / "hashes.json"

    def content(self):
        return json.loads(self.hashes.read_text()) if self.hashes.exists() else {}

    def stage(self, batch, name, fields):
        with open(self.root / f"{batch}.staged", "a") as out:
            out.write(json.dumps([name, fields]) + "\n")

    def publish(self, batches):
        hashes = self.content()
        for batch in batches:
            staged = self.root / f"{batch}.staged"
            for line in staged.read_text().splitlines() if staged.exists() else ():
                name, fields = json.loads(line)
                hashes.setdefault(name, {}).update(fields)
        self.hashes.write_text(json.dumps(hashes))

    def discard(self, run):
        for staged in self.root.glob(f"{run}*.staged"):
            staged.unlink()


def test_entries_arrive_together_or_not_at_all(spark):
    root = tempfile.mkdtemp(prefix="run-")
    entries = spark.createDataFrame([("models", f"m{i}", str(i)) for i in range(25)] + [("days", "x", "1")],
                                    "hash string, field string, value string").repartition(3)
    write_entries(entries, lambda: FileHashServer(root), batch_size=4)
    first = {"models": {f"m{i}": str(i) for i in range(25)}, "days": {"x": "1"}}
    assert FileHashServer(root).content() == first

    broken = F.when(F.col("field") == "m7", F.raise_error(F.lit("unreadable"))).otherwise("new")
    with pytest.raises(PySparkException):
        write_entries(entries.withColumn("value", broken), lambda: FileHashServer(root), batch_size=4)
    assert FileHashServer(root).content() == first
    assert not list(Path(root).glob("*.staged"))

    write_entries(entries.where("hash = 'days'").withColumn("value", F.lit("2")), lambda: FileHashServer(root))
    assert FileHashServer(root).content() == {**first, "days": {"x": "2"}}

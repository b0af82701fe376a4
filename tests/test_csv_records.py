"""CSV records read in splits: exact numbers and texts, whatever falls on a split's end."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest

from platterstat.plans.ingest import ingest_csv_drops
from platterstat.sources import csv_records
from platterstat.sources.csv_records import place_splits, read_csv_records


@pytest.fixture
def small_splits(spark):
    """Splits of 150 bytes, so that one file is read by many tasks."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "150")
    yield
    for name, value in zip(names, old):
        spark.conf.set(name, value)


def test_one_file_read_by_many_tasks(spark, small_splits):
    # Made-up fields with commas, quotes and line breaks of both kinds; one is longer than several splits.
    draw = random.Random(4)
    rows = [["".join(draw.choices(['a', 'é', ',', '"', '\n', '\r\n', ' '], k=draw.randint(0, 12))) for _ in range(3)] for _ in range(300)]
    rows[40][1] = 'line\n"of" many\n' * 60
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/dc01")
    expected = set()
    for file, order, ending in (("a.csv", [0, 1, 2], "\n"), ("b.csv", [2, 0, 1], "\r\n")):
        with open(f"{root}/dc01/{file}", "w", newline="") as out:
            writer = csv.writer(out, lineterminator=ending)
            writer.writerow(["xyz"[i] for i in order])
            for number, row in enumerate(rows, 2):
                writer.writerow([row[i] for i in order])
                expected.add((f"dc01/{file}", number, *(value or None for value in row), None))
    found = read_csv_records(spark, f"{root}/*/*.csv", ["x", "y", "z", "absent"])
    assert spark.read.text(f"{root}/*/*.csv").rdd.getNumPartitions() > 20
    records = [tuple(row) for row in found.collect()]
    assert len(records) == 600 and set(records) == expected


def test_splits_get_their_place_from_those_before():
    # The second split begins within quotes, so its lines count the other way round.
    places = place_splits([("b", 0, False, 4, 0), ("a", 50, True, 7, 2), ("a", 0, True, 3, 1), ("a", 99, False, 5, 0)])
    assert {key: (place.before, place.inside) for key, place in places.items()} == {
        ("a", 0): (0, False), ("a", 50): (3, True), ("a", 99): (5, False), ("b", 0): (0, False)}


def test_drop_delivered_twice_is_stored_once_and_replaces_the_last_run(spark):
    root = tempfile.mkdtemp(prefix="run-")
    for delivery in (1, 2):
        folder = f"{root}/drops/delivery={delivery}/file_name=dc01%2Fdrop.csv"
        os.makedirs(folder)
        with open(f"{folder}/part.csv", "w") as out:
            out.write('failure,date,model,serial_number\n1,2025-09-03T00:00:00,"M ""1"", x",S1\n1.0,2025-9-3,,S2\n')
    for _ in range(2):
        rows = ingest_csv_drops(spark, f"{root}/drops", f"{root}/typed").orderBy("line_no").collect()
        assert [(row["file_name"], row["line_no"], str(row["date"]), row["model"], row["serial_number"], row["failure"])
                for row in rows] == [("dc01/drop.csv", 2, "2025-09-03", 'M "1", x', "S1", 1),
                                     ("dc01/drop.csv", 3, "None", None, "S2", None)]


def test_records_with_and_without_quotes_have_the_same_fields():
    for fields in (["a", " b ", ""], ["", ""], ["QRX 8T", "é", "0"]):
        quoted = ",".join(f'"{field}"' for field in fields)
        assert csv_records.parse_record(",".join(fields)) == csv_records.parse_record(quoted) == fields

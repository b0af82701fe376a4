"""Raw drop jobs checked against plain-Python versions on the same lines."""

from __future__ import annotations

import math
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from platterstat.sources.raw import scan_raw_csv, type_raw_lines
from tests.conftest import data_root

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def valid_day(text):
    if text is None:
        return False
    head = text.split("T", 1)[0]
    if not DAY.fullmatch(head):
        return False
    import datetime as dt
    try:
        dt.date.fromisoformat(head)
        return True
    except ValueError:
        return False


def distinct_lines(folder):
    rows = pq.read_table(os.path.join(folder, "raw_readings.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["file_name"], r["line_no"]), r)
    return list(seen.values())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


# Invented malformed drop: a quoted comma, an extra column, bad flags,
# vaults, hours and dates, and a line cut short after the serial.
MALFORMED = (
    "date,serial_number,model,failure,vault_id,extra,s9_power_on_hours\n"
    '2024-03-01T00:00:00.000000,K1,"MQ,1",1,10,7,12.0\n'
    "2024-03-01,K2,MX 100,0,10,,13\n"
    "2024-03-01T00:00:00.000000,K3,MX 100,yes,10,,14.0\n"
    "2024-03-01T00:00:00.000000,K4,MX 100,1,n/a,,15.0\n"
    "2024-03-01T00:00:00.000000,K5,MX 100,0,10,,NaN\n"
    "not-a-date,K6,MX 100,0,10,,16.0\n"
    "2024-03-01T00:00:00.000000,K7\n"
)


def test_csv_reader_binds_by_name_and_keeps_every_line(spark):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/dc07")
    with open(f"{root}/dc07/drive_stats_2024-03-01.csv", "w") as fh:
        fh.write(MALFORMED)
    typed = {r["serial_number"]: r for r in
             type_raw_lines(scan_raw_csv(spark, f"{root}/*/*.csv")).collect()}
    assert len(typed) == 7
    k1 = typed["K1"]
    assert k1["model"] == "MQ,1" and k1["s9_power_on_hours"] == 12.0
    assert k1["file_name"] == "dc07/drive_stats_2024-03-01.csv" and k1["line_no"] == 2
    assert typed["K2"]["date"] == k1["date"] and typed["K2"]["s9_power_on_hours"] == 13.0
    assert typed["K3"]["failure"] is None
    assert typed["K4"]["vault_id"] is None
    assert typed["K5"]["s9_power_on_hours"] is None
    assert typed["K6"]["date"] is None
    k7 = typed["K7"]
    assert k7["line_no"] == 8 and k7["model"] is None and k7["failure"] is None
    assert all(not (isinstance(v, float) and math.isnan(v)) for r in typed.values()
               for v in r.asDict().values())

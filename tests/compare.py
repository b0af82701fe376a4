"""Result comparison helpers: multiset equality with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in ("drive_readings", "raw_readings", "kv_entries"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(statement)
    columns = list(rel.columns)
    return columns, [tuple(r) for r in rel.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], digits: int = 6) -> None:
    got = Counter(tuple(_norm(v, digits) for v in row) for row in actual)
    want = Counter(tuple(_norm(v, digits) for v in row) for row in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")

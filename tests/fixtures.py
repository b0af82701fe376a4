"""Small invented tables for edge-case tests (all rows are made up)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRAPPED_SCHEMA = (
    "date string, serial_number string, model string, "
    "capacity_bytes struct<member0: bigint, member1: string>, "
    "failure struct<member0: int, member1: string>, "
    "vault_id struct<member0: bigint, member1: string>, "
    "s9_power_on_hours struct<member0: double, member1: string>")

# Invented readings covering ties, NULL keys, duplicates, recoveries and
# NULL hours: (day, serial, model, failure, vault, hours).
EDGE_READINGS = [
    ("2024-03-01", "A1", "MX 100", 1, 10, 100.0),
    ("2024-03-01", "A2", "MY200", 1, 10, 200.0),
    ("2024-03-02", "A3", "MX 100", 1, 10, 300.0),
    ("2024-03-02", "A4", "MH900", 0, 10, 0.0),
    ("2024-03-01", "B1", "MY200", 1, 20, 400.0),
    ("2024-03-01", "B1", "MY200", 1, 20, 400.0),
    ("2024-03-01", "B2", "MY200", 1, 20, 500.0),
    ("2024-03-02", "B2", "MY200", 0, 20, 524.0),
    ("2024-03-02", "C1", "MZ300", 1, 30, 600.0),
    ("2024-03-02", "C2", "MZ300", 1, 30, 700.0),
    ("2024-03-02", "C3", "MZ300", 1, 30, None),
    ("2024-03-02", "C4", "MZ300", 1, 30, 800.0),
    ("2024-03-02", "D1", "MX 100", 0, 40, 876.0),
    ("2024-03-03", "D1", "MX 100", 1, 40, 900.0),
    ("2024-03-03", "D2", "MX 100", 1, 40, 1000.0),
    ("2024-03-03", "D3", "MX 100", 1, 40, 1100.0),
    ("2024-03-03", "D4", "MX 100", 1, 40, 1200.0),
    ("2024-03-03", None, "MX 100", 1, 40, 9999.0),
    ("2024-03-03", "E1", None, 1, 50, 1300.0),
    ("2024-03-03", "F1", "MW400", 1, None, 1400.0),
    ("2024-03-03", "F2", "MW400", 1, None, 1500.0),
    ("2024-03-02", "G1", "MH900", 0, 60, 50.0),
    ("2024-03-03", "G1", "MH900", None, 60, 74.0),
    ("2024-03-02", "G2", "MH900", 0, 60, 5000.0),
    ("2024-03-03", "G2", "MH900", 0, 60, 24.0),
    ("2024-03-03", "G3", "MH900", 0, 60, 2000.0),
    (None, "G4", "MH900", 0, 60, 8888.0),
]


def wrap(value, text=None):
    return None if value is None and text is None else (value, text)


def wrapped_readings(spark: SparkSession, rows=EDGE_READINGS) -> DataFrame:
    data = [(None if d is None else f"{d}T00:00:00.000000", s, m, wrap(4000000000000),
             wrap(f), wrap(v), wrap(h)) for d, s, m, f, v, h in rows]
    return spark.createDataFrame(data, WRAPPED_SCHEMA)


# Invented dashboard store: stale fields, a 'None' field, other hashes.
EDGE_STORE = [
    ("query1", "2024-02-01_10_1", "3"),
    ("query1", "2024-03-01_10_1", "9"),
    ("query2a", "MX 100", "1"),
    ("query2a", "OLD MODEL", "4"),
    ("query2b", "99_", "2"),
    ("failed_stats", "min_hours", "1.0"),
    ("panel_meta", "title", " Fleet – view "),
]


def write_tables(spark: SparkSession, root: str, readings: DataFrame,
                 store_rows=EDGE_STORE) -> str:
    """Write a data folder with drive_readings and kv_entries; returns it."""
    folder = os.path.join(root, uuid.uuid4().hex)
    readings.coalesce(1).write.parquet(f"{folder}/drive_readings.parquet")
    spark.createDataFrame(store_rows, "hash string, field string, value string") \
        .coalesce(1).write.parquet(f"{folder}/kv_entries.parquet")
    return folder


def as_dicts(df: DataFrame) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def flag_column(df: DataFrame) -> DataFrame:
    return df.withColumn("failure", F.col("failure").cast("int"))

"""Locating and scanning the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

READINGS = "drive_readings"
RAW_READINGS = "raw_readings"
KV_ENTRIES = "kv_entries"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (a folder or a URI)."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir \
        else data_dir.rstrip("/") + f"/{name}.parquet"


def scan_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Scan Parquet at any filesystem URI, whatever its suffix.

    Column pruning and filter pushdown reach the scan, so a later projection
    of two columns reads only those two.
    """
    return spark.read.parquet(uri)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, name))

"""Headerless CSV exports of report results.

Values with a comma, a quote or a line break are quoted, inner quotes are
doubled, surrounding spaces are kept, and NULL and empty text are empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headerless CSV into the new folder ``path``.

    Every export goes to a folder of its own run, so nothing earlier is
    overwritten; the folder is returned.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The exact text lines of an export, one row per line (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")

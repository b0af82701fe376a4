"""The canonical, flat form of drive readings.

The stored readings wrap each numeric column in a union struct whose
``member0`` branch holds the typed value (``member1`` only catches malformed
source text). Every analysis reads the flat form built here, so no operator
needs to know about the wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from platterstat.functions import day_of, hours_value, member0
from platterstat.sources.tables import READINGS, read_table

# Canonical flat schema of one reading.
READING_COLUMNS = ("date", "serial_number", "model", "capacity_bytes", "failure",
                   "vault_id", "s9_power_on_hours")
READING_TYPES = {
    "date": "date", "serial_number": "string", "model": "string",
    "capacity_bytes": "bigint", "failure": "int", "vault_id": "bigint",
    "s9_power_on_hours": "double",
}
WRAPPED_COLUMNS = ("capacity_bytes", "failure", "vault_id", "s9_power_on_hours")


def flatten_readings(df: DataFrame, keep_date_text: bool = False) -> DataFrame:
    """One flat typed row per input row.

    ``date`` becomes the day of its first ten characters (NULL when invalid);
    wrapped columns become their ``member0`` value; NaN hours become NULL.
    Input that is already flat passes through with the same rules. Nothing
    is dropped, so the row count is unchanged.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    date_type = types.get("date")
    if isinstance(date_type, StringType):
        date_col = day_of("date")
    else:
        date_col = F.col("date").cast("date")
    cols = [date_col.alias("date"),
            F.col("serial_number").cast("string").alias("serial_number"),
            F.col("model").cast("string").alias("model")]
    for name in WRAPPED_COLUMNS:
        value = member0(name, types.get(name)).cast(READING_TYPES[name])
        if name == "s9_power_on_hours":
            value = hours_value(value)
        cols.append(value.alias(name))
    if keep_date_text:
        cols.append(F.col("date").cast("string").alias("date_text"))
    return df.select(*cols)


def read_readings(spark: SparkSession, data_dir: str, keep_date_text: bool = False) -> DataFrame:
    """Scan ``drive_readings`` under ``data_dir`` and flatten it."""
    return flatten_readings(read_table(spark, data_dir, READINGS), keep_date_text)

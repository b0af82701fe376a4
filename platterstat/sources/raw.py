"""Raw daily CSV drops: reading them and typing their text fields.

A drop is one file ``dcNN/drive_stats_yyyy-MM-dd.csv``. Every field arrives
as text; typing never fails, it turns unreadable text into NULL, so no line
is ever lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from platterstat.functions import day_before_t, decimal_text, int_text
from platterstat.sources.csv_records import read_csv_records
from platterstat.sources.tables import RAW_READINGS, read_table

# Data fields of a drop, in the order the files carry them.
RAW_FIELDS = ("date", "serial_number", "model", "capacity_bytes", "failure", "datacenter",
              "vault_id", "pod_id", "pod_slot_num", "s5_reallocated_sector_count",
              "s9_power_on_hours", "s194_temperature_celsius")
TEXT_FIELDS = ("serial_number", "model", "datacenter")
BIGINT_FIELDS = ("capacity_bytes", "vault_id", "s5_reallocated_sector_count")
INT_FIELDS = ("failure", "pod_id", "pod_slot_num", "s194_temperature_celsius")
LINE_KEY = ("file_name", "line_no")
# Lines that one task compares; they take up to 0.7 KB of its memory each.
LINES_PER_TASK = 500_000

RAW_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType())]
    + [StructField(name, StringType()) for name in RAW_FIELDS])

TYPED_COLUMNS = ("file_name", "line_no", "date", "serial_number", "model", "capacity_bytes",
                 "failure", "datacenter", "vault_id", "pod_id", "pod_slot_num",
                 "s5_reallocated_sector_count", "s9_power_on_hours",
                 "s194_temperature_celsius")


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw lines table (one row per delivered CSV line)."""
    return read_table(spark, data_dir, RAW_READINGS)


def scan_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV drop files with their header, binding columns by name.

    ``path`` is a folder partitioned by ``file_name`` or a glob of the files, such
    as ``drops/*/*.csv``. Every field stays text, and an empty or missing one is
    NULL. Large drops are read by several tasks; see ``sources.csv_records``.
    """
    return read_csv_records(spark, path, RAW_FIELDS)


def brought_together(lines: DataFrame, *keys: str, count: int) -> DataFrame:
    """``lines`` shuffled so that those with equal ``keys`` meet in one task.

    ``count`` is about their number. More lines get more partitions instead of larger
    ones, ``LINES_PER_TASK`` in each at most on average, so a task's memory does not grow
    with the table. Their number is given, as adaptive execution would otherwise join
    partitions by their compressed size, and packed lines take many times that in memory.

    There are no more than Spark writes without sorting, unless there are more cores.
    Beyond that number, each task that reads the table would hold its whole input split
    in memory to sort it, which takes more than somewhat larger partitions do.
    """
    tasks = -(-count // LINES_PER_TASK)
    if tasks > 1:
        context = lines.sparkSession.sparkContext
        unsorted = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
        return lines.repartition(max(min(tasks, unsorted), context.defaultParallelism), *keys)
    return lines.repartition(*keys)


def distinct_lines(raw: DataFrame, count: int | None = None) -> DataFrame:
    """One row per (file_name, line_no); a re-delivered line appears once.

    Lines equal in these two keys are copies of each other, so removing
    whole-row duplicates leaves exactly one row per key. Whole-row
    ``distinct`` runs as a hash aggregation keyed on the full row; dropping
    duplicates by the two keys alone would carry the other twelve text
    fields as ``first()`` buffers, which Spark can only sort-aggregate.

    Copies are brought together first. Few lines have any, so looking for them
    before the shuffle would only gather all lines of an input split in memory.

    ``count`` is about the number of lines. Without it they are counted, which for
    stored Parquet reads no more than the files' footers.
    """
    return brought_together(raw, *LINE_KEY, count=raw.count() if count is None else count).distinct()


def type_raw_lines(raw: DataFrame) -> DataFrame:
    """Type the text fields of raw lines; unreadable text becomes NULL.

    The date is the day before any 'T'; integer fields need whole base-10
    integer text (so 'yes', '1.0' and 'n/a' are NULL); hours are decimal
    text with NaN as NULL and negative values kept. Text fields are copied
    exactly.
    """
    cols = []
    for name in TYPED_COLUMNS:
        if name in LINE_KEY or name in TEXT_FIELDS:
            cols.append(F.col(name))
        elif name == "date":
            cols.append(day_before_t("date").alias("date"))
        elif name in BIGINT_FIELDS:
            cols.append(int_text(name, "bigint").alias(name))
        elif name in INT_FIELDS:
            cols.append(int_text(name, "int").alias(name))
        else:
            cols.append(decimal_text(name).alias(name))
    return raw.select(*cols)


def typed_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw lines under ``data_dir``, typed."""
    return type_raw_lines(distinct_lines(read_raw_lines(spark, data_dir)))

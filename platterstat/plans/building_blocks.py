"""Jobs that expose the building blocks of the reports one by one.

Each runs a single step of the fleet reports over the stored tables, so the
step can be inspected, timed or reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platterstat.functions import MIDNIGHT_SUFFIX, day_of
from platterstat.operators import failures as fo
from platterstat.operators import hours as ho
from platterstat.operators.positions import with_position
from platterstat.operators.quantiles import QUARTILES, approx_quantiles
from platterstat.plans import sql_forms
from platterstat.session import new_run_dir
from platterstat.sources.kvstore import hash_fields
from platterstat.sources.raw import distinct_lines, read_raw_lines, type_raw_lines
from platterstat.sources.readings import read_readings
from platterstat.sources.tables import KV_ENTRIES, READINGS, read_table, scan_parquet, table_path
from platterstat.sources.versioned import VersionedTable

FAILURE_TABLE_COLUMNS = ("date", "vault_id", "failure", "model")
HOURS_TABLE_COLUMNS = ("date", "serial_number", "failure", "s9_power_on_hours")


def _ingest_projection(spark: SparkSession, data_dir: str, job: str,
                       columns: tuple[str, ...]) -> DataFrame:
    typed = type_raw_lines(distinct_lines(read_raw_lines(spark, data_dir)))
    table = VersionedTable(spark, new_run_dir(spark, job) + "/table")
    version = table.commit({"data": typed.select(*columns)})
    return table.read("data", version)


def ingest_failure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (date, vault_id, failure, model) of every drop line, stored as Parquet."""
    return _ingest_projection(spark, data_dir, "ingest_failure_table", FAILURE_TABLE_COLUMNS)


def ingest_hours_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (date, serial_number, failure, hours) of every drop line, stored as Parquet."""
    return _ingest_projection(spark, data_dir, "ingest_hours_table", HOURS_TABLE_COLUMNS)


def scan_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table exactly as stored (wrapped columns included)."""
    return scan_parquet(spark, table_path(data_dir, READINGS))


# A view built on a view: failed readings, then counted per model in SQL.
FAILURES_VIEW_SQL = "SELECT * FROM readings WHERE failure = 1"
MODEL_COUNTS_OVER_VIEW_SQL = "SELECT model, count(*) AS count FROM failures GROUP BY model"


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts per model, in SQL over a view defined on another view."""
    sql_forms.register_readings(read_readings(spark, data_dir))
    spark.sql(FAILURES_VIEW_SQL).createOrReplaceTempView("failures")
    return spark.sql(MODEL_COUNTS_OVER_VIEW_SQL)


def scan_kv_hash(spark: SparkSession, data_dir: str, name: str = "query2a") -> DataFrame:
    """Every field and value of one stored hash."""
    return hash_fields(read_table(spark, data_dir, KV_ENTRIES), name)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failure-table projection: day, vault, flag and model."""
    return read_readings(spark, data_dir).select(*FAILURE_TABLE_COLUMNS)


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the derived ``operating_hours`` column appended."""
    readings = read_readings(spark, data_dir)
    return readings.withColumn("operating_hours", F.col("s9_power_on_hours"))


def split_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with flag 0 or 1, labelled failed or non_failed."""
    readings = read_readings(spark, data_dir).where(F.col("failure").isin(0, 1))
    label = F.when(F.col("failure") == 1, "failed").otherwise("non_failed")
    return readings.withColumn("cohort", label)


def having_group_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (day, vault, flag), keeping the groups whose flag is 1.

    The filter is on a grouping key, so it is pushed below the aggregation
    and into the scan.
    """
    counts = fo.count_by_day_vault_flag(read_readings(spark, data_dir))
    return counts.where(F.col("failure") == 1)


def hours_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum latest-reading hours per cohort flag."""
    rows = ho.cohort_rows(read_readings(spark, data_dir))
    return rows.groupBy("failure").agg(F.min("operating_hours").alias("min_hours"),
                                       F.max("operating_hours").alias("max_hours"))


def hours_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latest-reading hours quartiles per cohort flag."""
    rows = ho.cohort_rows(read_readings(spark, data_dir))
    q = rows.groupBy("failure").agg(approx_quantiles("operating_hours", QUARTILES).alias("_q"))
    return q.select("failure", *[F.col("_q")[i].alias(n)
                                 for i, n in enumerate(ho.QUARTILE_NAMES)])


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2-to-4 failure vault-days in display order, with their position."""
    days = fo.vault_daily_failures(read_readings(spark, data_dir))
    placed = with_position(days, F.col("date").asc_nulls_last(), F.col("vault_id").asc_nulls_last())
    return placed.withColumn("position", F.col("position").cast("int"))


def sort_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts per model in ranking order, with their position.

    The single ordered window runs over per-model counts, whose size is
    bounded by the model list.
    """
    counts = fo.failures_by_model(read_readings(spark, data_dir))
    return counts.withColumn("position", F.row_number().over(
        Window.orderBy(*fo.ranking_order("model"))))


def join_model_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top vaults with their failed models joined by commas."""
    top = fo.top_vaults_with_models(read_readings(spark, data_dir))
    return top.select("vault_id", "count", F.array_join("models", ",").alias("models"))


def day_from_iso_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored date text with the day it denotes and the CSV
    spelling of that day."""
    stored = read_table(spark, data_dir, READINGS).select(F.col("date").alias("date_text"))
    days = stored.distinct().withColumn("day", day_of(F.col("date_text")))
    return days.withColumn("csv_date", F.when(F.col("day").isNotNull(), F.concat(
        F.col("day").cast("string"), F.lit(MIDNIGHT_SUFFIX))))


"""Report jobs over the drive readings of a data folder.

Each job scans ``drive_readings`` under ``data_dir``, flattens it once and
applies one operator. Only the columns a job uses are read from Parquet, and
the failure filter is pushed into the scan as a nested-field predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterstat.operators import failures as fo
from platterstat.operators import hours as ho
from platterstat.operators import latest as lo
from platterstat.operators import trends
from platterstat.plans import sql_forms
from platterstat.sources.readings import read_readings


def normalize_drive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings as flat typed rows (the form every analysis reads)."""
    return read_readings(spark, data_dir)


def failure_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading whose failure flag is exactly 1, repeats kept."""
    return fo.failed_rows(read_readings(spark, data_dir))


def count_by_day_vault_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (day, vault, failure flag), before any filtering."""
    return fo.count_by_day_vault_flag(read_readings(spark, data_dir))


def failures_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed rows per model (exact text, NULL model as one group)."""
    return fo.failures_by_model(read_readings(spark, data_dir))


def failures_by_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed rows per vault (NULL vault as one group)."""
    return fo.failures_by_vault(read_readings(spark, data_dir))


def vault_model_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed rows per (vault, model) pair, the matrix behind both rankings."""
    return fo.vault_model_failures(read_readings(spark, data_dir))


def model_daily_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed rows per (day, model), the series behind model trend panels."""
    return fo.model_daily_failures(read_readings(spark, data_dir))


def failed_models_by_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted set of failed models of every vault with failures."""
    return fo.failed_models_by_vault(read_readings(spark, data_dir))


def vault_daily_failures(spark: SparkSession, data_dir: str,
                         counts: Sequence[int] = fo.DEFAULT_COUNTS) -> DataFrame:
    """Vault-days whose number of failed readings is in ``counts`` (2, 3 or 4)."""
    return fo.vault_daily_failures(read_readings(spark, data_dir), counts)


def top_failing_models(spark: SparkSession, data_dir: str, k: int = fo.DEFAULT_K) -> DataFrame:
    """The k models with most failed rows, ties broken by model name."""
    return fo.top_failing_models(read_readings(spark, data_dir), k)


def top_failing_vaults(spark: SparkSession, data_dir: str, k: int = fo.DEFAULT_K) -> DataFrame:
    """The k vaults with most failed rows, ties broken by vault id."""
    return fo.top_failing_vaults(read_readings(spark, data_dir), k)


def top_vaults_with_models(spark: SparkSession, data_dir: str, k: int = fo.DEFAULT_K) -> DataFrame:
    """Top-k vaults by failures with each vault's sorted failed-model set."""
    return fo.top_vaults_with_models(read_readings(spark, data_dir), k)


def top_models_per_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vault, its k models with most failures (positions 1..k)."""
    return fo.top_models_per_vault(read_readings(spark, data_dir))


def failure_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts at vault-day, day and whole-span level in one result."""
    return fo.failure_count_rollup(read_readings(spark, data_dir))


def vault_day_failure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vault-days saw each number of failures."""
    return fo.vault_day_failure_histogram(read_readings(spark, data_dir))


def model_failure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's share of failed rows and the cumulative share in ranking"""
    return fo.model_failure_share(read_readings(spark, data_dir))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading taken on its drive's greatest day, ties and repeats kept."""
    return lo.latest_readings(read_readings(spark, data_dir))


def latest_date_by_drive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-NULL serial with its greatest valid day (NULL if it has none)."""
    return lo.latest_date_by_drive(read_readings(spark, data_dir))


def latest_reading_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest readings labelled 'failed' (flag 1) or 'non_failed' (flag 0)."""
    return lo.latest_reading_cohorts(read_readings(spark, data_dir))


def drive_hours_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, approximate quartiles, max and row count of hours per cohort."""
    return ho.drive_hours_by_cohort(read_readings(spark, data_dir))


def failed_drive_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours summary of drives whose latest reading is a failure."""
    return ho.failed_drive_hours(read_readings(spark, data_dir))


def non_failed_drive_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours summary of drives whose latest reading reports no failure."""
    return ho.non_failed_drive_hours(read_readings(spark, data_dir))


def exact_cohort_hours_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`drive_hours_by_cohort`, with exact nearest-rank quartiles."""
    return ho.exact_cohort_hours_quartiles(read_readings(spark, data_dir))


def vault_hours_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vault, latest readings with exact min, lower median and max hours."""
    return ho.vault_hours_summary(read_readings(spark, data_dir))


def hours_at_failure_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: failed drives and the hours they had at their first failure."""
    return ho.hours_at_failure_by_model(read_readings(spark, data_dir))


# SQL forms: the same reports written as Spark SQL over a view.

def vault_daily_failures_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vault-days with 2 to 4 failures, in Spark SQL."""
    return sql_forms.vault_daily_failures_sql(spark, read_readings(spark, data_dir))


def top_failing_models_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most failing models, in Spark SQL."""
    return sql_forms.top_failing_models_sql(spark, read_readings(spark, data_dir))


def top_failing_vaults_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most failing vaults, in Spark SQL."""
    return sql_forms.top_failing_vaults_sql(spark, read_readings(spark, data_dir))


def top_vaults_with_models_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most failing vaults with their failed models, in Spark SQL."""
    return sql_forms.top_vaults_with_models_sql(spark, read_readings(spark, data_dir))


def failed_drive_hours_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours summary of the failed cohort, in Spark SQL."""
    return sql_forms.cohort_hours_sql(spark, read_readings(spark, data_dir), 1)


def non_failed_drive_hours_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours summary of the non-failed cohort, in Spark SQL."""
    return sql_forms.cohort_hours_sql(spark, read_readings(spark, data_dir), 0)


# A default question for the ad-hoc SQL entry point: failed readings per model
# and day. Any other statement over the ``readings`` view works the same way.
DEFAULT_ADHOC_SQL = """
SELECT model, date, count(*) AS readings, sum(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS failures
FROM readings
GROUP BY model, date
"""


def adhoc_sql_over_readings(spark: SparkSession, data_dir: str,
                            statement: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Register the flat readings as the view ``readings`` and run ``statement``."""
    return sql_forms.run_sql(spark, read_readings(spark, data_dir), statement)


def unwrap_union_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wrapped columns reduced to their typed ``member0`` values."""
    return read_readings(spark, data_dir).select(
        "capacity_bytes", "failure", "vault_id", "s9_power_on_hours")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of readings in the table."""
    return read_readings(spark, data_dir).agg(F.count(F.lit(1)).alias("total_events"))


def vault_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days on which a vault had failures."""
    return trends.vault_failure_streaks(read_readings(spark, data_dir))


def model_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per model and week, with the change from the week before."""
    return trends.model_failure_trend(read_readings(spark, data_dir))

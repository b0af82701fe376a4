"""Spark SQL forms of the fleet reports.

Each statement reads the flat readings registered as the temporary view
``readings`` and returns the same result as its DataFrame counterpart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

READINGS_VIEW = "readings"

VAULT_DAILY_FAILURES_SQL = """
SELECT date, vault_id, 1 AS failure, count(*) AS count
FROM readings
WHERE failure = 1
GROUP BY date, vault_id
HAVING count(*) IN ({counts})
"""

TOP_FAILING_MODELS_SQL = """
SELECT model, count(*) AS count
FROM readings
WHERE failure = 1
GROUP BY model
ORDER BY count DESC, model ASC NULLS LAST
LIMIT {k}
"""

TOP_FAILING_VAULTS_SQL = """
SELECT vault_id, count(*) AS count
FROM readings
WHERE failure = 1
GROUP BY vault_id
ORDER BY count DESC, vault_id ASC NULLS LAST
LIMIT {k}
"""

TOP_VAULTS_WITH_MODELS_SQL = """
WITH per_vault AS (
  SELECT vault_id, count(*) AS count, array_sort(collect_set(model)) AS models
  FROM readings
  WHERE failure = 1
  GROUP BY vault_id
), ranked AS (
  SELECT * FROM per_vault ORDER BY count DESC, vault_id ASC NULLS LAST LIMIT {k}
)
SELECT vault_id, count, models FROM ranked WHERE vault_id IS NOT NULL
"""

COHORT_HOURS_SQL = """
WITH dated AS (
  SELECT * FROM readings WHERE serial_number IS NOT NULL AND date IS NOT NULL
), latest_day AS (
  SELECT serial_number, max(date) AS date FROM dated GROUP BY serial_number
), latest AS (
  SELECT d.failure, d.s9_power_on_hours AS operating_hours
  FROM dated d LEFT SEMI JOIN latest_day l
    ON d.serial_number = l.serial_number AND d.date = l.date
  WHERE d.failure = {flag}
), summary AS (
  SELECT min(operating_hours) AS min_hours,
         percentile_approx(operating_hours, array(0.25, 0.5, 0.75), {accuracy}) AS q,
         max(operating_hours) AS max_hours,
         count(*) AS total_events
  FROM latest
)
SELECT min_hours, q[0] AS percentile_25, q[1] AS median_hours, q[2] AS percentile_75,
       max_hours, total_events
FROM summary
"""


def register_readings(readings: DataFrame, name: str = READINGS_VIEW) -> str:
    """Name the flat readings as a temporary view for SQL."""
    readings.createOrReplaceTempView(name)
    return name


def run_sql(spark: SparkSession, readings: DataFrame, statement: str,
            view: str = READINGS_VIEW) -> DataFrame:
    """Register ``readings`` as ``view`` and run any SQL statement over it."""
    register_readings(readings, view)
    return spark.sql(statement)


def vault_daily_failures_sql(spark: SparkSession, readings: DataFrame,
                             counts: Sequence[int] = (2, 3, 4)) -> DataFrame:
    statement = VAULT_DAILY_FAILURES_SQL.format(counts=", ".join(str(int(c)) for c in counts))
    return run_sql(spark, readings, statement)


def top_failing_models_sql(spark: SparkSession, readings: DataFrame, k: int = 10) -> DataFrame:
    return run_sql(spark, readings, TOP_FAILING_MODELS_SQL.format(k=int(k)))


def top_failing_vaults_sql(spark: SparkSession, readings: DataFrame, k: int = 10) -> DataFrame:
    return run_sql(spark, readings, TOP_FAILING_VAULTS_SQL.format(k=int(k)))


def top_vaults_with_models_sql(spark: SparkSession, readings: DataFrame,
                               k: int = 10) -> DataFrame:
    return run_sql(spark, readings, TOP_VAULTS_WITH_MODELS_SQL.format(k=int(k)))


def cohort_hours_sql(spark: SparkSession, readings: DataFrame, flag: int,
                     accuracy: int = 10000) -> DataFrame:
    """One cohort's summary; an ungrouped aggregate gives a row even when the
    cohort is empty."""
    return run_sql(spark, readings,
                   COHORT_HOURS_SQL.format(flag=int(flag), accuracy=int(accuracy)))

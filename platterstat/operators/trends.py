"""Failures over time: runs of bad days per vault and weekly counts per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterstat.operators.failures import failed_rows

VAULT_FAILURE_STREAKS_DUCKDB = """
WITH days AS (
  SELECT vault_id.member0 AS vault_id, try_cast(left(date, 10) AS DATE) AS day, count(*) AS n
  FROM drive_readings WHERE failure.member0 = 1 GROUP BY ALL),
runs AS (
  SELECT *, day - (row_number() OVER (PARTITION BY vault_id ORDER BY day))::INT AS run
  FROM days WHERE vault_id IS NOT NULL AND day IS NOT NULL)
SELECT vault_id, min(day) AS streak_start, max(day) AS streak_end, count(*)::INT AS days,
       sum(n)::BIGINT AS failures
FROM runs GROUP BY vault_id, run
"""

MODEL_FAILURE_TREND_DUCKDB = """
WITH flat AS (
  SELECT model, failure.member0 = 1 AS failed, try_cast(left(date, 10) AS DATE) AS day FROM drive_readings),
weeks AS (
  SELECT unnest(generate_series(date_trunc('week', min(day)), date_trunc('week', max(day)),
                                INTERVAL 7 DAY))::DATE AS week_start FROM flat),
models AS (SELECT DISTINCT model FROM flat WHERE failed AND day IS NOT NULL),
counts AS (
  SELECT m.model, w.week_start, count(f.day) AS failures
  FROM models m CROSS JOIN weeks w LEFT JOIN flat f
    ON f.model IS NOT DISTINCT FROM m.model AND f.failed AND date_trunc('week', f.day) = w.week_start
  GROUP BY ALL)
SELECT model, week_start, failures,
       failures - lag(failures) OVER (PARTITION BY model ORDER BY week_start) AS change
FROM counts
"""


def vault_failure_streaks(readings: DataFrame) -> DataFrame:
    """Longest runs of consecutive days on each of which a vault had a failure.

    Days are counted first, so the window holds one row per vault and day.
    """
    days = (failed_rows(readings).where(F.col("vault_id").isNotNull() & F.col("date").isNotNull())
            .groupBy("vault_id", "date").agg(F.count(F.lit(1)).alias("n")))
    # Within a run, the day and its position rise together.
    position = F.row_number().over(Window.partitionBy("vault_id").orderBy("date"))
    return (days.withColumn("run", F.date_sub("date", position)).groupBy("vault_id", "run")
            .agg(F.min("date").alias("streak_start"), F.max("date").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.sum("n").alias("failures"))
            .drop("run"))


def model_failure_trend(readings: DataFrame) -> DataFrame:
    """Failures per model and week (from Monday) with the change from the week before.

    Every model that failed has a row for each week of the readings' span.
    """
    week = F.date_trunc("week", "date").cast("date")
    first, last = readings.agg(F.min(week), F.max(week)).first()
    counts = (failed_rows(readings).where(F.col("date").isNotNull())
              .groupBy("model", week.alias("week_start")).agg(F.count(F.lit(1)).alias("n")))
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 7 DAYS"))
    by_week = counts.groupBy("model").agg(
        F.map_from_entries(F.collect_list(F.struct("week_start", "n"))).alias("by_week"))
    filled = by_week.select("model", "by_week", F.explode(span).alias("week_start"))

    def failures(day):
        return F.coalesce(F.element_at("by_week", day), F.lit(0))

    return filled.select(
        "model", "week_start", failures(F.col("week_start")).alias("failures"),
        F.when(F.col("week_start") > F.lit(first), failures(F.col("week_start"))
               - failures(F.date_sub("week_start", 7))).alias("change"))

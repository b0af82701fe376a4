"""Power-on hours summaries at each drive's latest reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterstat.operators.latest import latest_readings
from platterstat.session import checkpointed
from platterstat.operators.quantiles import (
    DEFAULT_ACCURACY,
    QUARTILES,
    approx_quantiles,
    exact_nearest_rank,
)

SUMMARY_COLUMNS = ("min_hours", "percentile_25", "median_hours", "percentile_75",
                   "max_hours", "total_events")
QUARTILE_NAMES = ("percentile_25", "median_hours", "percentile_75")
COHORT_FLAGS = (1, 0)


def cohort_rows(readings: DataFrame) -> DataFrame:
    """Latest readings whose flag is 1 or 0, with the cohort flag and hours.

    The latest readings are computed once for both cohorts.
    """
    return (latest_readings(readings).where(F.col("failure").isin(*COHORT_FLAGS))
            .select("failure", F.col("s9_power_on_hours").alias("operating_hours")))


def _both_cohorts(summary: DataFrame) -> DataFrame:
    """Keep one row per cohort flag even when a cohort is empty.

    A grouped aggregate has no row for an empty cohort; joining to the
    two-row flag list restores it with NULL hours and a count of 0.
    """
    spark = summary.sparkSession
    flags = spark.createDataFrame([(f,) for f in COHORT_FLAGS], "failure int")
    joined = flags.join(summary, "failure", "left")
    return joined.select("failure", *[F.col(c) for c in SUMMARY_COLUMNS[:-1]],
                         F.coalesce(F.col("total_events"), F.lit(0)).cast("bigint")
                         .alias("total_events"))


def drive_hours_by_cohort(readings: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Min, approximate quartiles, max and row count of hours per cohort.

    One grouped aggregation serves both cohorts; a single percentile sketch
    per cohort yields all three quartiles. ``total_events`` counts every
    cohort row, NULL hours included; the hour statistics skip NULLs.
    """
    rows = cohort_rows(readings)
    summary = (rows.groupBy("failure")
               .agg(F.min("operating_hours").alias("min_hours"),
                    approx_quantiles("operating_hours", QUARTILES, accuracy).alias("_q"),
                    F.max("operating_hours").alias("max_hours"),
                    F.count(F.lit(1)).alias("total_events"))
               .select("failure", "min_hours",
                       *[F.col("_q")[i].alias(name) for i, name in enumerate(QUARTILE_NAMES)],
                       "max_hours", "total_events"))
    return _both_cohorts(summary)


def exact_cohort_hours_quartiles(readings: DataFrame) -> DataFrame:
    """As :func:`drive_hours_by_cohort`, with exact nearest-rank quartiles.

    The cohort rows (one or a few per drive) are materialised once and feed
    both the min/max/count aggregate and the exact quartiles.
    """
    rows = checkpointed(cohort_rows(readings))
    base = (rows.groupBy("failure")
            .agg(F.min("operating_hours").alias("min_hours"),
                 F.max("operating_hours").alias("max_hours"),
                 F.count(F.lit(1)).alias("total_events")))
    quartiles = exact_nearest_rank(rows, ["failure"], "operating_hours", QUARTILES,
                                   QUARTILE_NAMES)
    summary = base.join(quartiles, "failure", "left").select(
        "failure", *SUMMARY_COLUMNS)
    return _both_cohorts(summary)


def cohort_summary(readings: DataFrame, flag: int, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """The one-row summary of one cohort (1 failed, 0 non-failed)."""
    return (drive_hours_by_cohort(readings, accuracy)
            .where(F.col("failure") == flag).select(*SUMMARY_COLUMNS))


def failed_drive_hours(readings: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Hours summary of drives whose latest reading is a failure."""
    return cohort_summary(readings, 1, accuracy)


def non_failed_drive_hours(readings: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Hours summary of drives whose latest reading reports no failure."""
    return cohort_summary(readings, 0, accuracy)


def vault_hours_summary(readings: DataFrame) -> DataFrame:
    """Per vault, latest readings with exact min, lower median and max hours."""
    latest = checkpointed(latest_readings(readings).where(F.col("vault_id").isNotNull())
                          .select("vault_id", "failure", "s9_power_on_hours"))
    base = (latest.groupBy("vault_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("failure") == 1, 1)).alias("failed"),
                 F.min("s9_power_on_hours").alias("min_hours"),
                 F.max("s9_power_on_hours").alias("max_hours")))
    median = exact_nearest_rank(latest, ["vault_id"], "s9_power_on_hours", (0.5,),
                                ("median_hours",))
    return (base.join(median, "vault_id", "left")
            .select("vault_id", "rows", "failed", "min_hours", "median_hours", "max_hours"))


def hours_at_failure_by_model(readings: DataFrame) -> DataFrame:
    """Per model: failed drives and the hours they had at their first failure.

    A drive's failure hours are the largest non-NULL hours among its failed
    rows on its earliest failure day. Drives without such hours still count
    in ``failed_drives``. The median is the exact lower median.
    """
    failed = readings.where((F.col("failure") == 1) & F.col("model").isNotNull()
                            & F.col("serial_number").isNotNull())
    # Earliest failure day per drive; rows with a NULL day cannot be ordered,
    # so they only count when the drive has no dated failure.
    days = failed.groupBy("serial_number").agg(F.min("date").alias("_first"))
    first = checkpointed(failed.join(days, "serial_number")
                         .where(F.col("date").eqNullSafe(F.col("_first")))
                         .groupBy("model", "serial_number")
                         .agg(F.max("s9_power_on_hours").alias("hours")))
    base = (first.groupBy("model")
            .agg(F.count(F.lit(1)).alias("failed_drives"),
                 F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours")))
    median = exact_nearest_rank(first, ["model"], "hours", (0.5,), ("median_hours",))
    return (base.join(median, "model", "left")
            .select("model", "failed_drives", "min_hours", "median_hours", "max_hours"))

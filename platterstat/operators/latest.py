"""Each drive's latest reporting day and the readings taken on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COHORT_LABELS = {1: "failed", 0: "non_failed"}


def dated_readings(readings: DataFrame) -> DataFrame:
    """Readings that can take part in a latest-day comparison."""
    return readings.where(F.col("serial_number").isNotNull() & F.col("date").isNotNull())


def latest_readings(readings: DataFrame) -> DataFrame:
    """Every reading taken on its drive's greatest day, ties and repeats kept.

    Each drive's greatest day comes from a partial aggregation (one row per
    drive and task reaches the shuffle); the readings are then kept by a
    left-semi join on (drive, day). A drive-day with a huge number of rows
    is a skewed join partition that adaptive execution splits across tasks,
    where a window over the drive would have to sort it in one task. The
    flag and hours come from the returned row itself.
    """
    dated = dated_readings(readings)
    latest_day = dated.groupBy("serial_number").agg(F.max("date").alias("date"))
    return (dated.join(latest_day, ["serial_number", "date"], "left_semi")
            .select(*readings.columns))


def latest_date_by_drive(readings: DataFrame) -> DataFrame:
    """Each non-NULL serial with its greatest valid day (NULL if it has none)."""
    return (readings.where(F.col("serial_number").isNotNull())
            .groupBy("serial_number")
            .agg(F.max("date").alias("latest_detection_date")))


def latest_reading_cohorts(readings: DataFrame) -> DataFrame:
    """Latest readings labelled 'failed' (flag 1) or 'non_failed' (flag 0).

    The cohort comes from the latest row, so a drive that failed and later
    reported 0 is non-failed; rows with another or NULL flag are in neither.
    """
    latest = latest_readings(readings).where(F.col("failure").isin(0, 1))
    cohort = F.when(F.col("failure") == 1, COHORT_LABELS[1]).otherwise(COHORT_LABELS[0])
    return latest.select("serial_number", "date", cohort.alias("cohort"),
                         F.col("s9_power_on_hours").alias("operating_hours"))

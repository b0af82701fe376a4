"""Per-drive histories: gaps, silences, recoveries, duplicates and counters.

Each drive's history is reduced to one row per (serial, day) by a partial
aggregation before any per-drive window runs, so a window partition holds at
most one row per day of the span for a drive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _drive_days(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("serial_number").isNotNull() & F.col("date").isNotNull())


def drive_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Stretches of missing days between two reporting days of a drive."""
    days = _drive_days(readings).select("serial_number", "date").distinct()
    by_drive = Window.partitionBy("serial_number").orderBy("date")
    with_next = days.withColumn("_next", F.lead("date").over(by_drive))
    gaps = with_next.where(F.datediff("_next", "date") > 1)
    return gaps.select("serial_number",
                       F.date_add("date", 1).alias("gap_start"),
                       F.date_sub("_next", 1).alias("gap_end"),
                       (F.datediff("_next", "date") - 1).cast("int").alias("missing_days"))


def drives_gone_silent(readings: DataFrame) -> DataFrame:
    """Drives whose last report is before the last day and was not a failure."""
    # A drive sits in few vaults, so each task keeps a row or two per drive, not one per day.
    per_vault = _drive_days(readings).groupBy("serial_number", "vault_id").agg(
        F.max("date").alias("_last"),
        F.max(F.when(F.col("failure") == 1, F.col("date"))).alias("_last_failure"))
    # The latest day comes first, then the least vault that is known.
    place = F.struct(-F.unix_date("_last"), F.col("vault_id").isNull(), "vault_id")
    last = per_vault.groupBy("serial_number").agg(
        F.max("_last").alias("last_date"), F.max("_last_failure").alias("_last_failure"),
        F.min_by("vault_id", place).alias("last_vault_id"))
    # The table's last day, as a scalar subquery: computed once, then used
    # as a constant by every task.
    end = readings.select(F.max("date")).scalar()
    failed = F.col("_last_failure").eqNullSafe(F.col("last_date"))
    return (last.where((F.col("last_date") < end) & ~failed)
            .select("serial_number", "last_date",
                    F.datediff(end, F.col("last_date")).cast("int").alias("days_silent"),
                    "last_vault_id"))


def drives_recovered_after_failure(readings: DataFrame) -> DataFrame:
    """Drives that failed and later reported again without a failure.

    The healthy readings are joined to the (few) failed drives first, so
    only rows of failed drives reach the final aggregation's shuffle.
    """
    rows = _drive_days(readings)
    first_fail = rows.where(F.col("failure") == 1).groupBy("serial_number").agg(
        F.min("date").alias("first_failure_date"))
    after = (rows.where(F.col("failure") == 0).select("serial_number", "date")
             .join(first_fail, "serial_number")
             .where(F.col("date") > F.col("first_failure_date")))
    return after.groupBy("serial_number", "first_failure_date").agg(
        F.max("date").alias("last_ok_date"),
        F.count_distinct("date").alias("ok_days_after"))


def duplicate_drive_days(readings: DataFrame) -> DataFrame:
    """Drive-days with more than one reading, and whether the copies agree.

    Copies are compared on every flattened column plus the full date text;
    NULLs compare equal because they take part as grouping values.
    """
    rows = _drive_days(readings)
    version = F.struct("date_text", "model", "capacity_bytes", "failure", "vault_id",
                       "s9_power_on_hours")
    versions = rows.groupBy("serial_number", "date", version.alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"))
    per_day = versions.groupBy("serial_number", "date").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_versions"))
    return (per_day.where(F.col("rows") > 1)
            .select("serial_number", "date", F.col("rows").cast("bigint"),
                    "distinct_versions", (F.col("distinct_versions") == 1).alias("identical")))


def power_on_hours_regressions(readings: DataFrame) -> DataFrame:
    """Drive-days whose power-on hours fell below the previous day with hours."""
    per_day = (_drive_days(readings).where(F.col("s9_power_on_hours").isNotNull())
               .groupBy("serial_number", "date")
               .agg(F.max("s9_power_on_hours").alias("hours")))
    by_drive = Window.partitionBy("serial_number").orderBy("date")
    with_prev = (per_day.withColumn("prev_date", F.lag("date").over(by_drive))
                 .withColumn("prev_hours", F.lag("hours").over(by_drive)))
    return (with_prev.where(F.col("hours") < F.col("prev_hours"))
            .select("serial_number", "date", "hours", "prev_date", "prev_hours",
                    (F.col("prev_hours") - F.col("hours")).alias("drop")))


def failed_drive_histories(readings: DataFrame) -> DataFrame:
    """Every reading of drives that ever failed, with days to the first failure."""
    first_fail = (_drive_days(readings).where(F.col("failure") == 1)
                  .groupBy("serial_number").agg(F.min("date").alias("failure_date")))
    history = readings.where(F.col("serial_number").isNotNull()).join(
        first_fail, "serial_number")
    return history.select(
        "serial_number", "date", "model", "vault_id", "failure", "s9_power_on_hours",
        "failure_date", F.datediff("failure_date", "date").cast("int").alias("days_to_failure"))

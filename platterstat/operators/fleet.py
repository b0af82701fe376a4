"""Fleet-level measures: daily activity, failure rates, capacity and mix.

Distinct counts (drives per day, drive-days per model) are computed by first
reducing to distinct keys with a partial aggregation and then counting, so
no task ever holds all serials of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterstat.session import checkpointed

DAYS_PER_YEAR = 365
HOURS_PER_YEAR = 8760


def afr_percent(failures: str = "failures", drive_days: str = "drive_days") -> F.Column:
    """Annualized failure rate in percent: failures per drive-year."""
    return F.try_divide(F.col(failures) * F.lit(100.0),
                        F.col(drive_days) / F.lit(float(DAYS_PER_YEAR)))


def daily_fleet_failures(readings: DataFrame) -> DataFrame:
    """Per day: distinct drives, readings, distinct failed drives and their ratio."""
    dated = readings.where(F.col("date").isNotNull())
    per_drive_day = (dated.groupBy("date", "serial_number")
                     .agg(F.count(F.lit(1)).alias("_rows"),
                          F.max(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("_failed")))
    per_day = per_drive_day.groupBy("date").agg(
        F.count("serial_number").alias("drives"),
        F.sum("_rows").alias("readings"),
        F.sum(F.when(F.col("serial_number").isNotNull(), F.col("_failed")).otherwise(0))
        .alias("failures"))
    return per_day.select(
        "date", "drives", "readings", F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("drives") > 0, F.col("failures") / F.col("drives")).alias("failure_rate"))


def _per_drive(readings: DataFrame, group: str) -> DataFrame:
    """Per (group, serial): distinct reporting days and whether it failed.

    The distinct day count is planned as one aggregation on
    (group, serial, day) whose shuffle is on (group, serial), so the
    drive-level result needs a single exchange.
    """
    usable = readings.where(F.col("serial_number").isNotNull() & F.col("date").isNotNull()
                            & F.col(group).isNotNull())
    return usable.groupBy(group, "serial_number").agg(
        F.count_distinct("date").alias("_days"),
        F.max(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("_failed"))


def model_failure_rates(readings: DataFrame) -> DataFrame:
    """Annualized failure rate per model from drive-days and failed drives."""
    per_model = _per_drive(readings, "model").groupBy("model").agg(
        F.sum("_days").alias("drive_days"), F.sum("_failed").cast("bigint").alias("failures"))
    return per_model.select("model", "drive_days", "failures", afr_percent().alias("afr_percent"))


def vault_failure_rates(readings: DataFrame) -> DataFrame:
    """Annualized failure rate per vault, with its distinct drives."""
    per_vault = _per_drive(readings, "vault_id").groupBy("vault_id").agg(
        F.count(F.lit(1)).alias("drives"), F.sum("_days").alias("drive_days"),
        F.sum("_failed").cast("bigint").alias("failures"))
    return per_vault.select("vault_id", "drives", "drive_days", "failures",
                            afr_percent().alias("afr_percent"))


def failure_hazard_by_age(readings: DataFrame) -> DataFrame:
    """Failure rate per model and age in whole years of power-on hours.

    Each drive-day counts once, placed by its reading with the most hours;
    it is a failure when any of its rows carries flag 1. ``max_by`` picks the
    placing row inside the aggregation, with no window and no join.
    """
    usable = readings.where(F.col("serial_number").isNotNull() & F.col("model").isNotNull()
                            & F.col("date").isNotNull() & (F.col("s9_power_on_hours") >= 0))
    # Order rows by hours, then model, so a tie on hours still places the
    # drive-day deterministically.
    rank_key = F.struct(F.col("s9_power_on_hours"), F.col("model"))
    per_day = usable.groupBy("serial_number", "date").agg(
        F.max_by(F.struct("model", "s9_power_on_hours"), rank_key).alias("_top"),
        F.max(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("_failed"))
    placed = per_day.select(
        F.col("_top.model").alias("model"),
        F.floor(F.col("_top.s9_power_on_hours") / HOURS_PER_YEAR).cast("int").alias("age_years"),
        "_failed")
    grouped = placed.groupBy("model", "age_years").agg(
        F.count(F.lit(1)).alias("drive_days"), F.sum("_failed").cast("bigint").alias("failures"))
    return grouped.select("model", "age_years", "drive_days", "failures",
                          afr_percent().alias("afr_percent"))


def fleet_capacity_by_day(readings: DataFrame) -> DataFrame:
    """Per day and vault: drives reporting and their total capacity in bytes."""
    usable = readings.where(F.col("serial_number").isNotNull() & F.col("date").isNotNull()
                            & F.col("vault_id").isNotNull())
    per_drive = usable.groupBy("date", "vault_id", "serial_number").agg(
        F.max(F.when(F.col("capacity_bytes") > 0, F.col("capacity_bytes"))).alias("_cap"))
    return per_drive.groupBy("date", "vault_id").agg(
        F.count(F.lit(1)).alias("drives"),
        F.coalesce(F.sum(F.col("_cap").cast("decimal(38,0)")),
                   F.lit(0).cast("decimal(38,0)")).alias("capacity_bytes"),
        F.count(F.when(F.col("_cap").isNull(), 1)).alias("unknown_capacity"))


def vault_model_diversity(readings: DataFrame) -> DataFrame:
    """Per vault: drives, distinct models, and the dominant model's share.

    Both counts come from the distinct (vault, model, serial) triples, which are
    stored first, so the readings are scanned and shuffled once.
    """
    usable = readings.where(F.col("serial_number").isNotNull() & F.col("model").isNotNull()
                            & F.col("vault_id").isNotNull())
    pairs = checkpointed(usable.select("vault_id", "model", "serial_number").distinct())
    per_model = pairs.groupBy("vault_id", "model").agg(F.count(F.lit(1)).alias("_serials"))
    drives = pairs.groupBy("vault_id").agg(F.count_distinct("serial_number").alias("drives"))
    # Most serials first, then the lower model: min_by over (-count, model).
    best = per_model.groupBy("vault_id").agg(
        F.count(F.lit(1)).alias("models"),
        F.min_by(F.struct("model", "_serials"),
                 F.struct((-F.col("_serials")).alias("_neg"), F.col("model"))).alias("_top"))
    return (best.join(drives, "vault_id")
            .select("vault_id", "drives", "models", F.col("_top.model").alias("top_model"),
                    (F.col("_top._serials") / F.col("drives")).alias("top_share")))


def new_drives_by_day(readings: DataFrame) -> DataFrame:
    """Drives first seen on each day after the span's first day, by model."""
    usable = readings.where(F.col("serial_number").isNotNull() & F.col("model").isNotNull()
                            & F.col("date").isNotNull())
    # One row per drive and model leaves the scan, so no task sorts its readings.
    firsts = (usable.groupBy("serial_number", "model").agg(F.min("date").alias("date"))
              .groupBy("serial_number").agg(F.min(F.struct("date", "model")).alias("first"))
              .select("first.date", "first.model"))
    counted = firsts.groupBy("date", "model").agg(F.count(F.lit(1)).alias("new_drives"))
    # The span's first day, as a scalar subquery: computed once, then used as
    # a constant by every task.
    start = readings.select(F.min("date")).scalar()
    return counted.where(F.col("date") > start).select("date", "model", "new_drives")


def vault_rolling_failures_7d(readings: DataFrame) -> DataFrame:
    """Per vault and reporting day: failures that day and in the trailing 7 days.

    The trailing window is a range frame over the day number, so calendar
    days without rows count as zero without being materialised.
    """
    usable = readings.where(F.col("date").isNotNull() & F.col("vault_id").isNotNull())
    per_day = usable.groupBy("vault_id", "date").agg(
        F.count(F.when(F.col("failure") == 1, 1)).alias("failures_day"))
    day_number = F.unix_date(F.col("date"))
    trailing = (Window.partitionBy("vault_id").orderBy(day_number).rangeBetween(-6, 0))
    return per_day.select("vault_id", "date", "failures_day",
                          F.sum("failures_day").over(trailing).alias("failures_7d"))

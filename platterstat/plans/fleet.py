"""Fleet, history, sketch and survival jobs over the drive readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platterstat.operators import anomalies, fleet, sketches, survival, timeline
from platterstat.sources.readings import read_readings
from platterstat.sources.tables import READINGS, read_table


def daily_fleet_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct drives, readings, distinct failed drives and their ratio."""
    return fleet.daily_fleet_failures(read_readings(spark, data_dir))


def model_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized failure rate per model from drive-days and failed drives."""
    return fleet.model_failure_rates(read_readings(spark, data_dir))


def vault_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized failure rate per vault, with its distinct drives."""
    return fleet.vault_failure_rates(read_readings(spark, data_dir))


def failure_hazard_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate per model and age in whole years of power-on hours."""
    return fleet.failure_hazard_by_age(read_readings(spark, data_dir))


def fleet_capacity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and vault: drives reporting and their total capacity in bytes."""
    return fleet.fleet_capacity_by_day(read_readings(spark, data_dir))


def vault_model_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vault: drives, distinct models, and the dominant model's share."""
    return fleet.vault_model_diversity(read_readings(spark, data_dir))


def new_drives_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drives first seen on each day after the span's first day, by model."""
    return fleet.new_drives_by_day(read_readings(spark, data_dir))


def vault_rolling_failures_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vault and reporting day: failures that day and in the trailing 7 days."""
    return fleet.vault_rolling_failures_7d(read_readings(spark, data_dir))


def drive_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of missing days between two reporting days of a drive."""
    return timeline.drive_reporting_gaps(read_readings(spark, data_dir))


def drives_gone_silent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drives whose last report is before the last day and was not a failure."""
    return timeline.drives_gone_silent(read_readings(spark, data_dir))


def drives_recovered_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drives that failed and later reported again without a failure."""
    return timeline.drives_recovered_after_failure(read_readings(spark, data_dir))


def duplicate_drive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive-days with more than one reading, and whether the copies agree."""
    return timeline.duplicate_drive_days(read_readings(spark, data_dir, keep_date_text=True))


def power_on_hours_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive-days whose power-on hours fell below the previous day with hours."""
    return timeline.power_on_hours_regressions(read_readings(spark, data_dir))


def failed_drive_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of drives that ever failed, with days to the first failure."""
    return timeline.failed_drive_histories(read_readings(spark, data_dir))


def approx_distinct_drives_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct serials per model (HyperLogLog++, relative error ``rsd``)."""
    return sketches.approx_distinct_drives_by_model(read_readings(spark, data_dir))


def approx_drives_by_vault_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct serials reporting per day and vault."""
    return sketches.approx_drives_by_vault_day(read_readings(spark, data_dir))


def approx_hours_quartiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hours quartiles per model at each drive's latest reading."""
    return sketches.approx_hours_quartiles_by_model(read_readings(spark, data_dir))


def frequent_models_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models holding at least ``share`` of all readings, with lower-bound counts."""
    return sketches.frequent_models_sketch(read_readings(spark, data_dir))


def survival_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier estimate per model at every time with at least one event."""
    return survival.survival_by_model(read_readings(spark, data_dir))


def wrapped_union_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wrapped column: NULL structs, values in the wrong branch, empty"""
    return anomalies.wrapped_union_anomalies(read_table(spark, data_dir, READINGS))

"""Jobs that keep their results at a lasting place, each run building on the one before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterstat.operators.day_sketches import day_sketches, summarize_spans
from platterstat.operators.drive_days import clean_drive_days as clean_days
from platterstat.operators.drive_days import drive_location_history as location_history
from platterstat.operators.failure_risk import drive_days, fit_risk_model, judged_days, score_drives
from platterstat.operators.failures import DEFAULT_COUNTS, DEFAULT_K
from platterstat.operators.incidents import vault_failure_incidents as incidents
from platterstat.operators.raw_quality import drop_day
from platterstat.plans.ingest import publish_reports
from platterstat.plans.publishing import Destination
from platterstat.session import checkpointed, new_run_dir
from platterstat.sources.kvstore import KVStore
from platterstat.sources.raw import distinct_lines, read_raw_lines, type_raw_lines, typed_raw_readings
from platterstat.sources.readings import READING_COLUMNS, read_readings
from platterstat.sources.tables import KV_ENTRIES, read_table
from platterstat.sources.versioned import FileSystemClient, VersionedTable


class FleetHistory:
    """Typed readings, CSV exports and the dashboard store in one lasting folder.

    The readings of each drop day are a table of their own, so a run writes only
    its own day, and repeating it replaces what it wrote. Any session that opens the
    same folder goes on from the last finished run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.destination = Destination(spark, f"{self.root}/exports", KVStore(spark, f"{self.root}/store"))

    def readings(self) -> DataFrame:
        """All typed drop lines so far."""
        days = [VersionedTable(self.spark, f"{self.root}/readings/{name}")
                for name in FileSystemClient(self.spark, f"{self.root}/readings").children()]
        return self.spark.read.parquet(*(day.part_path(day.current()) for day in days if day.current()))

    def add_drops(self, day: str, lines: DataFrame, k: int = DEFAULT_K,
                  counts: Sequence[int] = DEFAULT_COUNTS) -> DataFrame:
        """Take in the lines of one drop day and publish all reports; returns the store.

        ``k`` is the length of the rankings, ``counts`` the failures per vault-day
        that are reported.
        """
        VersionedTable(self.spark, f"{self.root}/readings/day={day}").commit({"data": type_raw_lines(distinct_lines(lines))})
        return publish_reports(self.readings().select(*READING_COLUMNS), self.destination, k, counts)


def run_drop_days(raw: DataFrame, history: FleetHistory, k: int = DEFAULT_K,
                  counts: Sequence[int] = DEFAULT_COUNTS) -> DataFrame:
    """One run per drop day of ``raw``, in order; returns the store after the last.

    Files without a drop day in their name come with the first run.
    """
    raw = raw.withColumn("drop_day", drop_day("file_name"))
    days = sorted(row[0] for row in raw.select("drop_day").distinct().collect() if row[0]) or [None]
    for day in days:
        now = F.col("drop_day").eqNullSafe(F.lit(day))
        if day == days[0]:
            now |= F.col("drop_day").isNull()
        history.add_drops(str(day), raw.where(now).drop("drop_day"), k, counts)
    return history.destination.store.read()


def nightly_dashboard_runs(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                           counts: Sequence[int] = DEFAULT_COUNTS) -> DataFrame:
    """The dashboard store after one refresh per drop day, each on top of the last."""
    history = FleetHistory(spark, new_run_dir(spark, "nightly_dashboard_runs"))
    history.destination.store.seed_if_empty(read_table(spark, data_dir, KV_ENTRIES))
    return run_drop_days(read_raw_lines(spark, data_dir), history, k, counts)


def clean_drive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per drive and day, stored as a table; rows without drive or day are set aside."""
    readings = read_readings(spark, data_dir)
    table = VersionedTable(spark, new_run_dir(spark, "clean_drive_days"))
    version = table.commit({"data": clean_days(readings),
                            "set_aside": readings.where("serial_number IS NULL OR date IS NULL")})
    return table.read("data", version)


def drive_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which chassis slot each drive occupied and from when to when, stored as a table."""
    table = VersionedTable(spark, new_run_dir(spark, "drive_location_history"))
    return table.read("data", table.commit({"data": location_history(read_raw_lines(spark, data_dir))}))


def vault_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vault-days with failures and how improbable they are by chance."""
    return incidents(read_readings(spark, data_dir))


def predict_drive_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every running drive's risk of failing within seven days; the model is saved."""
    days = checkpointed(drive_days(typed_raw_readings(spark, data_dir)))
    models = VersionedTable(spark, new_run_dir(spark, "predict_drive_failures") + "/models")
    fit_risk_model(judged_days(days), models)
    return score_drives(days, models)


def weekly_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, distinct drives and quartiles of hours per week, merged from stored daily sketches."""
    table = VersionedTable(spark, new_run_dir(spark, "weekly_fleet_summary"))
    version = table.commit({"data": day_sketches(read_readings(spark, data_dir))})
    weeks = summarize_spans(table.read("data", version), F.date_trunc("week", "date").cast("date"))
    return weeks.withColumnRenamed("span", "week")

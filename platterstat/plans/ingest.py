"""Jobs over the raw CSV drops: ingestion, quality checks, merges, and the
end-to-end dashboard refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterstat.operators import failures as fo
from platterstat.operators import hours as ho
from platterstat.operators import publish as po
from platterstat.operators import raw_quality as rq
from platterstat.plans.publishing import (
    EXPORT_FAILED_HOURS,
    EXPORT_NON_FAILED_HOURS,
    EXPORT_QUERY1,
    EXPORT_QUERY2A,
    EXPORT_QUERY2B,
    Destination,
    materialise,
    run_destination,
)
from platterstat.session import new_run_dir, stored_as_parquet
from platterstat.sources.day_table import DayTable
from platterstat.sources.raw import distinct_lines, read_raw_lines, scan_raw_csv, type_raw_lines
from platterstat.sources.readings import READING_COLUMNS, read_readings
from platterstat.sources.versioned import VersionedTable


def ingest_lines(raw: DataFrame, table: VersionedTable, count: int | None = None) -> DataFrame:
    """Type distinct raw lines and commit them as a new version of ``table``.

    Every line is kept, malformed ones included (their unreadable fields
    are NULL); the new version replaces the earlier one for readers. ``count`` is
    about the number of lines, if known.
    """
    version = table.commit({"data": type_raw_lines(distinct_lines(raw, count))})
    return table.read("data", version)


def ingest_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the raw drops under ``data_dir``, stored as Parquet."""
    table = VersionedTable(spark, new_run_dir(spark, "ingest_raw_readings") + "/typed_readings")
    return ingest_lines(read_raw_lines(spark, data_dir), table)


def ingest_csv_drops(spark: SparkSession, drops: str, table_dir: str) -> DataFrame:
    """Type the CSV drops under ``drops`` and store them as the new version of the
    table at ``table_dir``; a drop that was delivered twice counts once."""
    # Counting lines of text is much cheaper than parsing the records twice.
    return ingest_lines(scan_raw_csv(spark, drops), VersionedTable(spark, table_dir),
                        spark.read.text(drops).count())


def raw_readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and field: lines, NULL values and unreadable values."""
    return rq.raw_readings_quality_report(read_raw_lines(spark, data_dir))


def quarantine_lines(raw: DataFrame, quarantine: VersionedTable,
                     clean: VersionedTable) -> DataFrame:
    """Split distinct lines into a quarantine table (with reasons) and clean
    typed readings, judging every line once; returns the quarantine."""
    judged = stored_as_parquet(rq.judge_raw_lines(raw))
    bad = judged.where(F.size("reasons") > 0)
    good = judged.where(F.size("reasons") == 0).drop("reasons")
    version = quarantine.commit({"data": bad})
    clean.commit({"data": type_raw_lines(good)})
    return quarantine.read("data", version).select("file_name", "line_no", "reasons")


def quarantine_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside unusable drop lines with reasons; keep clean lines as typed readings."""
    run = new_run_dir(spark, "quarantine_raw_readings")
    return quarantine_lines(read_raw_lines(spark, data_dir),
                            VersionedTable(spark, f"{run}/quarantine"),
                            VersionedTable(spark, f"{run}/clean_readings"))


def late_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose reading day is before the drop day in their file name."""
    return rq.late_raw_readings(read_raw_lines(spark, data_dir))


def redelivered_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once: more rows than distinct line numbers."""
    return rq.redelivered_raw_files(read_raw_lines(spark, data_dir))


def model_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical model names written in two or more different ways."""
    return rq.model_name_variants(read_raw_lines(spark, data_dir))


def pod_slot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chassis slots reporting two or more distinct drives on one day."""
    return rq.pod_slot_conflicts(read_raw_lines(spark, data_dir))


def reconcile_raw_with_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive-days present in raw drops and typed readings whose flag or hours differ."""
    return rq.reconcile_raw_with_typed(read_raw_lines(spark, data_dir),
                                       read_readings(spark, data_dir))


def merge_raw_into_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings store with the drops' drive-days upserted, as a new version."""
    table = VersionedTable(spark, new_run_dir(spark, "merge_raw_into_readings") + "/readings")
    merged = rq.merge_raw_into_readings(read_readings(spark, data_dir),
                                        read_raw_lines(spark, data_dir))
    version = table.commit({"data": merged})
    return table.read("data", version)


def merge_drops(raw: DataFrame, store: DayTable) -> DataFrame:
    """Upsert the newest raw line of each drive-day; only the days of ``raw`` are rewritten."""
    new_rows = stored_as_parquet(rq.newest_raw_rows(raw))
    days = [row[0] for row in new_rows.select("date").distinct().collect()]
    if days:
        stored = store.read(days)
        store.write(new_rows if stored is None else rq.upsert_drive_days(stored, new_rows))
    return store.read()


def merge_drops_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings, stored by day, after a merge that rewrites only the drops' days."""
    store = DayTable(spark, new_run_dir(spark, "merge_drops_by_day"))
    store.write(read_readings(spark, data_dir))
    return merge_drops(read_raw_lines(spark, data_dir), store).select(*READING_COLUMNS)


def publish_reports(readings: DataFrame, dest: Destination, k: int = fo.DEFAULT_K,
                    counts: Sequence[int] = fo.DEFAULT_COUNTS) -> DataFrame:
    """Write the CSV exports of all dashboard reports and upsert their five hashes.

    The three failure reports come from one grouping-sets pass and the hours
    summaries from one latest-readings pass, each materialised once. Returns the
    whole store.
    """
    summaries = materialise(fo.failure_summaries(readings))
    vault_days = fo.vault_daily_failures_from(summaries, counts)
    top_models = fo.top_failing_models_from(summaries, k)
    top_vaults = fo.top_vaults_with_models_from(summaries, k)
    cohorts = materialise(ho.drive_hours_by_cohort(readings))
    dest.export(EXPORT_QUERY1, po.vault_daily_failures_csv_rows(vault_days))
    dest.export(EXPORT_QUERY2A, top_models)
    dest.export(EXPORT_QUERY2B, po.top_vaults_csv_rows(top_vaults))
    dest.export(EXPORT_FAILED_HOURS, po.cohort_csv_rows(cohorts, 1))
    dest.export(EXPORT_NON_FAILED_HOURS, po.cohort_csv_rows(cohorts, 0))
    entries = (po.query1_entries(vault_days)
               .unionByName(po.query2a_entries(top_models))
               .unionByName(po.query2b_entries(top_vaults))
               .unionByName(po.stats_entries(cohorts)))
    return dest.store.upsert(entries)


def refresh_dashboard(raw: DataFrame, typed_table: VersionedTable, dest: Destination,
                      k: int = fo.DEFAULT_K, counts: Sequence[int] = fo.DEFAULT_COUNTS) -> DataFrame:
    """Raw drops to dashboard in one job: ingest the drops into the typed table
    and publish all reports over it. Returns the whole store."""
    return publish_reports(ingest_lines(raw, typed_table).select(*READING_COLUMNS), dest, k, counts)


def refresh_fleet_dashboard(spark: SparkSession, data_dir: str, k: int = fo.DEFAULT_K,
                            counts: Sequence[int] = fo.DEFAULT_COUNTS) -> DataFrame:
    """Raw drops to dashboard store in one run; returns the whole store."""
    dest = run_destination(spark, data_dir, "refresh_fleet_dashboard")
    typed_table = VersionedTable(spark, f"{dest.run_dir}/typed_readings")
    return refresh_dashboard(read_raw_lines(spark, data_dir), typed_table, dest, k, counts)

"""Publishing jobs: CSV exports and upserts into the dashboard's hash store.

A publishing job computes its (small) result once, materialises it in the
shared checkpoint folder, and writes that one copy to every sink. CSV exports
and store versions go to new folders, so nothing already published is
overwritten; the latest committed version is the current one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterstat.operators import failures as fo
from platterstat.operators import hours as ho
from platterstat.operators import publish as po
from platterstat.session import checkpointed, new_run_dir
from platterstat.sources.csv_export import read_csv_lines, write_csv
from platterstat.sources.kvstore import KVStore, result_hashes
from platterstat.sources.readings import read_readings
from platterstat.sources.tables import KV_ENTRIES, read_table
from platterstat.sources.versioned import VersionedTable

# Export folder names, one per published result.
EXPORT_QUERY1 = "query1"
EXPORT_QUERY2A = "query2_1"
EXPORT_QUERY2B = "query2_2"
EXPORT_FAILED_HOURS = "query3_1"
EXPORT_NON_FAILED_HOURS = "query3_2"


@dataclass
class Destination:
    """Where a publishing run writes: CSV export roots and the hash store."""

    spark: SparkSession
    export_root: str
    store: KVStore
    run_dir: str = ""

    def export(self, name: str, df: DataFrame) -> str:
        """Write a new version of one CSV export and return its folder."""
        table = VersionedTable(self.spark, f"{self.export_root}/{name}")
        version = table.commit({"csv": df}, writer=write_csv)
        return table.part_path(version, "csv")


def run_destination(spark: SparkSession, data_dir: str, job: str) -> Destination:
    """A fresh destination for one run, its store seeded from ``kv_entries``."""
    run = new_run_dir(spark, job)
    store = KVStore(spark, f"{run}/store").seed_if_empty(read_table(spark, data_dir, KV_ENTRIES))
    return Destination(spark, f"{run}/exports", store, run)


def materialise(df: DataFrame) -> DataFrame:
    """Compute a small result once and keep it in the shared checkpoint folder."""
    return checkpointed(df)


def publish_vault_daily_failures_to(readings: DataFrame, dest: Destination) -> DataFrame:
    """Export the 2-to-4 failure vault-days and upsert the query1 hash."""
    vault_days = materialise(fo.vault_daily_failures(readings))
    dest.export(EXPORT_QUERY1, po.vault_daily_failures_csv_rows(vault_days))
    store = dest.store.upsert(po.query1_entries(vault_days))
    return store.where(F.col("hash") == po.QUERY1_HASH).select("field", "value")


def publish_top_failing_models_to(readings: DataFrame, dest: Destination,
                                  k: int = fo.DEFAULT_K) -> DataFrame:
    """Export the top-k models and upsert them into the query2a hash."""
    top = materialise(fo.top_failing_models(readings, k))
    dest.export(EXPORT_QUERY2A, top)
    store = dest.store.upsert(po.query2a_entries(top))
    return store.where(F.col("hash") == po.QUERY2A_HASH).select("field", "value")


def publish_top_vaults_with_models_to(readings: DataFrame, dest: Destination,
                                      k: int = fo.DEFAULT_K) -> DataFrame:
    """Export the top-k vaults with their models and upsert the query2b hash."""
    top = materialise(fo.top_vaults_with_models(readings, k))
    dest.export(EXPORT_QUERY2B, po.top_vaults_csv_rows(top))
    store = dest.store.upsert(po.query2b_entries(top))
    return store.where(F.col("hash") == po.QUERY2B_HASH).select("field", "value")


def publish_drive_hours_to(readings: DataFrame, dest: Destination) -> DataFrame:
    """Export both cohort summaries and upsert the two stats hashes.

    The latest readings are computed once, for both cohorts together.
    """
    cohorts = materialise(ho.drive_hours_by_cohort(readings))
    dest.export(EXPORT_FAILED_HOURS, po.cohort_csv_rows(cohorts, 1))
    dest.export(EXPORT_NON_FAILED_HOURS, po.cohort_csv_rows(cohorts, 0))
    entries = po.stats_entries(cohorts)
    store = dest.store.upsert(entries)
    return store.join(entries.select("hash", "field"), ["hash", "field"], "left_semi")


# Jobs over a data folder. Each run publishes into a new run folder below
# the shared checkpoint folder, seeded from the folder's ``kv_entries``.

def publish_vault_daily_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 2-to-4 failure vault-days and upsert hash query1; returns that hash."""
    dest = run_destination(spark, data_dir, "publish_vault_daily_failures")
    return publish_vault_daily_failures_to(read_readings(spark, data_dir), dest)


def publish_top_failing_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten most failing models and upsert hash query2a; returns that hash."""
    dest = run_destination(spark, data_dir, "publish_top_failing_models")
    return publish_top_failing_models_to(read_readings(spark, data_dir), dest)


def publish_top_vaults_with_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten most failing vaults with models and upsert query2b; returns it."""
    dest = run_destination(spark, data_dir, "publish_top_vaults_with_models")
    return publish_top_vaults_with_models_to(read_readings(spark, data_dir), dest)


def publish_drive_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both cohort hours summaries and upsert the two stats hashes."""
    dest = run_destination(spark, data_dir, "publish_drive_hours")
    return publish_drive_hours_to(read_readings(spark, data_dir), dest)


def vault_daily_failures_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of the vault-day CSV export, read back from the files."""
    dest = run_destination(spark, data_dir, "vault_daily_failures_csv")
    rows = po.vault_daily_failures_csv_rows(fo.vault_daily_failures(read_readings(spark, data_dir)))
    return read_csv_lines(spark, dest.export(EXPORT_QUERY1, rows))


def top_models_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of the top-models CSV export, read back from the files."""
    dest = run_destination(spark, data_dir, "top_models_csv")
    rows = fo.top_failing_models(read_readings(spark, data_dir))
    return read_csv_lines(spark, dest.export(EXPORT_QUERY2A, rows))


def top_vaults_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of the top-vaults CSV export, read back from the files."""
    dest = run_destination(spark, data_dir, "top_vaults_csv")
    rows = po.top_vaults_csv_rows(fo.top_vaults_with_models(read_readings(spark, data_dir)))
    return read_csv_lines(spark, dest.export(EXPORT_QUERY2B, rows))


def vault_daily_failure_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """query1 fields ``<day>_<vault>_1`` with the count as value."""
    return po.vault_daily_failure_keys(fo.vault_daily_failures(read_readings(spark, data_dir)))


def top_vault_model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """query2b fields ``<vault>_<model>_<model>…``; an empty set leaves a trailing '_'."""
    return po.top_vault_model_keys(fo.top_vaults_with_models(read_readings(spark, data_dir)))


def kv_stats_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two cohort summaries as twelve stats-hash entries."""
    return po.stats_entries(ho.drive_hours_by_cohort(read_readings(spark, data_dir)))


def read_dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entries of the five result hashes, exactly as stored."""
    return result_hashes(read_table(spark, data_dir, KV_ENTRIES))


def current_result_fields(readings: DataFrame) -> DataFrame:
    """(hash, field) of every query1, query2a and query2b field the data
    produces, from one grouping-sets pass over the failed readings."""
    summaries = materialise(fo.failure_summaries(readings))
    return (po.query1_entries(fo.vault_daily_failures_from(summaries))
            .unionByName(po.query2a_entries(fo.top_failing_models_from(summaries)))
            .unionByName(po.query2b_entries(fo.top_vaults_with_models_from(summaries)))
            .select("hash", "field"))


def kv_stale_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored result-hash fields the current data no longer produces."""
    store = read_table(spark, data_dir, KV_ENTRIES)
    current = current_result_fields(read_readings(spark, data_dir))
    in_scope = store.where(F.col("hash").isin(po.QUERY1_HASH, po.QUERY2A_HASH, po.QUERY2B_HASH))
    return in_scope.join(current, ["hash", "field"], "left_anti").select("hash", "field", "value")


def kv_upsert_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole store after merging every failed model's count into query2a."""
    dest = run_destination(spark, data_dir, "kv_upsert_model_counts")
    counts = fo.failures_by_model(read_readings(spark, data_dir))
    return dest.store.upsert(po.query2a_entries(counts))

"""A persisted failures-per-vault-day table kept up to date batch by batch.

Each batch of readings is counted and added into the table as a new
version, together with the list of batch ids applied so far. A batch id seen
before is skipped, so replaying a batch after a crash, or rerunning the whole
job, never counts anything twice. The table after any split of the readings
into batches equals the one-pass count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterstat.operators.failures import failed_rows
from platterstat.session import new_run_dir
from platterstat.sources.readings import flatten_readings
from platterstat.sources.tables import READINGS, table_path
from platterstat.sources.versioned import VersionedTable

COUNTS_SCHEMA = "date date, vault_id bigint, count bigint"


def batch_counts(readings: DataFrame) -> DataFrame:
    """Failed rows per (day, vault) of one batch; NULL days and vaults are skipped."""
    return (failed_rows(readings)
            .where(F.col("date").isNotNull() & F.col("vault_id").isNotNull())
            .groupBy("date", "vault_id").agg(F.count(F.lit(1)).alias("count")))


class VaultDailyFailureTable:
    """The persisted table and its record of applied batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root)

    def applied(self) -> DataFrame:
        if self.table.current() is None:
            return self.spark.createDataFrame([], "batch_id string")
        return self.table.read("applied")

    def counts(self) -> DataFrame:
        if self.table.current() is None:
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        return self.table.read("counts")

    def apply(self, readings: DataFrame, batch_id: str) -> bool:
        """Merge one batch's counts; False when ``batch_id`` was applied before."""
        if not self.applied().where(F.col("batch_id") == batch_id).isEmpty():
            return False
        merged = (self.counts().unionByName(batch_counts(readings))
                  .groupBy("date", "vault_id").agg(F.sum("count").cast("bigint").alias("count")))
        applied = self.applied().unionByName(
            self.spark.createDataFrame([(batch_id,)], "batch_id string"))
        self.table.commit({"counts": merged, "applied": applied})
        return True


def incremental_vault_daily_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored readings as a batch (twice, to show a replay adds
    nothing) and return the persisted table."""
    target = VaultDailyFailureTable(spark, new_run_dir(spark, "incremental") + "/vault_days")
    source = table_path(data_dir, READINGS)
    for _ in range(2):
        target.apply(flatten_readings(spark.read.parquet(source)), source)
    return target.counts()

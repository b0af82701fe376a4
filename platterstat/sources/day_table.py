"""A Parquet table kept by day, where a write touches only its own days.

Every write adds a folder ``version=N`` with one ``date=...`` folder for each day it
holds. Readers take each day from the newest finished version that has it, so a day is
replaced whole and all others stay as they are. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterstat.sources.versioned import FileSystemClient

# Spark writes this file when all tasks of a write have finished.
FINISHED = "_SUCCESS"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class DayTable:
    """Rows with a ``date`` column in a lasting folder; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._fs = FileSystemClient(spark, self.root)

    def day_folders(self) -> dict[str, str]:
        """Each stored day (as text) with the folder that holds it now."""
        found = {}
        for version in sorted(self._fs.children(), key=lambda name: int(name.split("=")[1])):
            if self._fs.exists(version, FINISHED):
                folder = f"{self.root}/{version}"
                for day in FileSystemClient(self.spark, folder).children():
                    found[day.split("=")[1]] = f"{folder}/{day}"
        return found

    def write(self, rows: DataFrame) -> None:
        """Replace the days that ``rows`` holds; rows without a day count as one day."""
        version = max((int(name.split("=")[1]) for name in self._fs.children()), default=0) + 1
        # Rebalancing gives a day few files, and a very large day several tasks.
        (rows.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date")
         .parquet(f"{self.root}/version={version}"))

    def read(self, days: Collection[date | None] | None = None) -> DataFrame | None:
        """All rows, or those of ``days``; None if no such day is stored."""
        folders = self.day_folders()
        if days is not None:
            names = {NO_DAY if day is None else day.isoformat() for day in days}
            folders = {day: folder for day, folder in folders.items() if day in names}
        if not folders:
            return None
        rows = self.spark.read.option("basePath", self.root).parquet(*folders.values())
        return rows.drop("version").withColumn("date", F.col("date").cast("date"))

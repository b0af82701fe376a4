"""The dashboard's key-value hash store as a versioned table.

Entries are ``(hash, field, value)`` rows, one per (hash, field). An upsert
writes a new version: the new entries plus every old entry whose
(hash, field) they do not replace. Upserting the same entries twice gives
the same store, so a retried publish is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterstat.sources.versioned import VersionedTable

ENTRY_KEY = ["hash", "field"]
ENTRY_COLUMNS = ["hash", "field", "value"]
# The hashes that feed the dashboard panels.
RESULT_HASHES = ("query1", "query2a", "query2b", "failed_stats", "non_failed_stats")


def upsert_entries(store: DataFrame, new_entries: DataFrame) -> DataFrame:
    """``new_entries`` replace equal (hash, field) entries; the rest stay.

    The entries to publish are small next to the store, so the anti-join is
    planned as a broadcast by adaptive execution when they fit its
    threshold, and as a shuffle join otherwise.
    """
    new_entries = new_entries.select(*ENTRY_COLUMNS).dropDuplicates(ENTRY_KEY)
    kept = store.select(*ENTRY_COLUMNS).join(new_entries.select(*ENTRY_KEY), ENTRY_KEY,
                                             "left_anti")
    return kept.unionByName(new_entries)


def hash_fields(store: DataFrame, name: str) -> DataFrame:
    """Every field and value of one hash, as a dashboard panel reads it."""
    return store.where(F.col("hash") == name).select("field", "value")


def result_hashes(store: DataFrame) -> DataFrame:
    """Entries of the five result hashes, unchanged."""
    return store.where(F.col("hash").isin(*RESULT_HASHES)).select(*ENTRY_COLUMNS)


class KVStore:
    """A versioned (hash, field, value) store in a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root)

    def seed_if_empty(self, entries: DataFrame) -> "KVStore":
        """Start the store from existing entries when it has no version yet."""
        if self.table.current() is None:
            self.table.commit({"data": entries.select(*ENTRY_COLUMNS)})
        return self

    def read(self) -> DataFrame:
        return self.table.read("data")

    def upsert(self, new_entries: DataFrame) -> DataFrame:
        """Write the merged store as a new version and return it."""
        merged = upsert_entries(self.read(), new_entries)
        version = self.table.commit({"data": merged})
        return self.table.read("data", version)

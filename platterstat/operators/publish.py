"""Shaping report results for the CSV exports and the key-value hashes.

Hash fields follow the dashboard's spelling: parts joined by '_', NULL
printed as 'None', counts in decimal, statistics as doubles with at least
one decimal and a NULL statistic as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterstat.functions import MIDNIGHT_SUFFIX, double_text, none_text
from platterstat.operators.hours import SUMMARY_COLUMNS

QUERY1_HASH = "query1"
QUERY2A_HASH = "query2a"
QUERY2B_HASH = "query2b"
STATS_HASHES = {1: "failed_stats", 0: "non_failed_stats"}


def _entries(df: DataFrame, hash_name: str) -> DataFrame:
    return df.select(F.lit(hash_name).alias("hash"), "field", "value")


def vault_daily_failure_keys(vault_days: DataFrame) -> DataFrame:
    """query1 fields ``<day>_<vault>_1`` with the count as value."""
    field = F.concat_ws("_", none_text(F.col("date").cast("string")), none_text("vault_id"),
                        F.lit("1"))
    return vault_days.select(field.alias("field"), F.col("count").cast("string").alias("value"))


def top_model_keys(top_models: DataFrame) -> DataFrame:
    """query2a fields: the model text ('None' for NULL) with its count."""
    return top_models.select(none_text("model").alias("field"),
                             F.col("count").cast("string").alias("value"))


def top_vault_model_keys(top_vaults: DataFrame) -> DataFrame:
    """query2b fields ``<vault>_<model>_<model>…``; an empty set leaves a trailing '_'."""
    field = F.concat(none_text("vault_id"), F.lit("_"), F.array_join("models", "_"))
    return top_vaults.select(field.alias("field"), F.col("count").cast("string").alias("value"))


def stats_entries(cohorts: DataFrame) -> DataFrame:
    """Twelve entries: one per statistic for each cohort's stats hash."""
    values = [F.struct(F.lit(name).alias("field"),
                       F.coalesce(F.col(name).cast("string") if name == "total_events"
                                  else double_text(name), F.lit("")).alias("value"))
              for name in SUMMARY_COLUMNS]
    hash_name = F.when(F.col("failure") == 1, STATS_HASHES[1]).otherwise(STATS_HASHES[0])
    return (cohorts.select(hash_name.alias("hash"), F.explode(F.array(*values)).alias("_e"))
            .select("hash", "_e.field", "_e.value"))


def query1_entries(vault_days: DataFrame) -> DataFrame:
    return _entries(vault_daily_failure_keys(vault_days), QUERY1_HASH)


def query2a_entries(top_models: DataFrame) -> DataFrame:
    return _entries(top_model_keys(top_models), QUERY2A_HASH)


def query2b_entries(top_vaults: DataFrame) -> DataFrame:
    return _entries(top_vault_model_keys(top_vaults), QUERY2B_HASH)


def vault_daily_failures_csv_rows(vault_days: DataFrame) -> DataFrame:
    """CSV shape of the vault-day report: the day carries its midnight time."""
    day = F.when(F.col("date").isNotNull(),
                 F.concat(F.col("date").cast("string"), F.lit(MIDNIGHT_SUFFIX)))
    return vault_days.select(day.alias("date"), "vault_id", "failure", "count")


def top_vaults_csv_rows(top_vaults: DataFrame) -> DataFrame:
    """CSV shape of the top vaults: models joined by ',' (quoted by the writer);
    an empty set is an empty field."""
    joined = F.array_join("models", ",")
    return top_vaults.select("vault_id", "count",
                             F.when(joined != "", joined).alias("models"))


def cohort_csv_rows(cohorts: DataFrame, flag: int) -> DataFrame:
    """One cohort's summary as its CSV row."""
    return cohorts.where(F.col("failure") == flag).select(*SUMMARY_COLUMNS)

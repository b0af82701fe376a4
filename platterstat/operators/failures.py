"""Failure counts and rankings over flat readings.

Every count here counts rows, so a repeated reading counts twice, and a NULL
key (day, vault or model) is a group of its own. Aggregations run as a
partial (map-side) count before the shuffle and a final count after it, so
even a model holding a third of all rows sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_COUNTS = (2, 3, 4)
DEFAULT_K = 10


def failed_rows(readings: DataFrame) -> DataFrame:
    """Rows whose failure flag is exactly 1 (the filter reaches the scan)."""
    return readings.where(F.col("failure") == 1)


def count_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per group of ``keys``, NULL keys included as groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def count_by_day_vault_flag(readings: DataFrame) -> DataFrame:
    """Rows per (day, vault, failure flag), before any filtering."""
    return count_rows(readings, "date", "vault_id", "failure")


def vault_daily_failures(readings: DataFrame, counts: Sequence[int] = DEFAULT_COUNTS) -> DataFrame:
    """Vault-days whose number of failed rows is in ``counts``."""
    per_day = count_rows(failed_rows(readings), "date", "vault_id")
    return (per_day.where(F.col("count").isin(list(counts)))
            .select("date", "vault_id", F.lit(1).alias("failure"), "count"))


def failures_by_model(readings: DataFrame) -> DataFrame:
    """Failed rows per model (exact text, NULL model as one group)."""
    return count_rows(failed_rows(readings), "model")


def failures_by_vault(readings: DataFrame) -> DataFrame:
    """Failed rows per vault (NULL vault as one group)."""
    return count_rows(failed_rows(readings), "vault_id")


def vault_model_failures(readings: DataFrame) -> DataFrame:
    """Failed rows per (vault, model) pair, the matrix behind both rankings."""
    return count_rows(failed_rows(readings), "vault_id", "model")


def model_daily_failures(readings: DataFrame) -> DataFrame:
    """Failed rows per (day, model), the series behind model trend panels."""
    return count_rows(failed_rows(readings), "date", "model")


def ranking_order(key: str) -> list[Column]:
    """Count descending, then the key ascending with NULL last: a total order,
    so the cut at rank k never depends on partitioning."""
    return [F.col("count").desc(), F.col(key).asc_nulls_last()]


def top_k(counts: DataFrame, key: str, k: int = DEFAULT_K) -> DataFrame:
    """The first ``k`` groups in ranking order.

    Sort plus limit plans as a top-k (TakeOrderedAndProject): each task keeps
    its best k rows and only those reach the final merge.
    """
    return counts.orderBy(*ranking_order(key)).limit(k)


def top_failing_models(readings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k models with most failed rows, ties broken by model name."""
    return top_k(failures_by_model(readings), "model", k)


def top_failing_vaults(readings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k vaults with most failed rows, ties broken by vault id."""
    return top_k(failures_by_vault(readings), "vault_id", k)


def sorted_model_set(model: str = "model") -> Column:
    """Distinct non-NULL models, sorted by code point."""
    return F.array_sort(F.collect_set(model))


def failed_models_by_vault(readings: DataFrame) -> DataFrame:
    """The sorted set of failed models of every vault with failures.

    A vault's set is bounded by the model list, so the collected set stays
    small however many rows the vault has.
    """
    return (failed_rows(readings).groupBy("vault_id")
            .agg(sorted_model_set().alias("models")))


def top_vaults_with_models(readings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k vaults by failures with each vault's sorted failed-model set.

    Count and model set come from one aggregation (one scan, one shuffle, no
    join). A NULL vault may take a place in the top k and is removed after
    the cut, so fewer than k rows may remain.
    """
    per_vault = (failed_rows(readings).groupBy("vault_id")
                 .agg(F.count(F.lit(1)).alias("count"), sorted_model_set().alias("models")))
    return top_k(per_vault, "vault_id", k).where(F.col("vault_id").isNotNull())


def top_models_per_vault(readings: DataFrame, k: int = 3) -> DataFrame:
    """For each vault, its k models with most failures (positions 1..k).

    The window is limited per vault before the shuffle (WindowGroupLimit), and
    a vault's rows are bounded by its model count after the partial count.
    """
    counts = count_rows(
        failed_rows(readings).where(F.col("vault_id").isNotNull() & F.col("model").isNotNull()),
        "vault_id", "model")
    order = Window.partitionBy("vault_id").orderBy(F.col("count").desc(), F.col("model").asc())
    return (counts.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k)
            .select("vault_id", "position", "model", "count"))


def failure_count_rollup(readings: DataFrame) -> DataFrame:
    """Failure counts at vault-day, day and whole-span level in one result.

    ``rollup`` computes the first two levels in one aggregation; the grouping
    id labels each row, so a NULL vault at vault-day level is not mistaken for
    a day subtotal. The total is a count without groups, which gives a row
    even when nothing failed.
    """
    failed = failed_rows(readings)
    rolled = (failed.rollup("date", "vault_id")
              .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid"))
              .where(F.col("_gid") < 3))
    level = F.when(F.col("_gid") == 0, "vault_day").otherwise("day")
    total = failed.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("total").alias("level"), F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("bigint").alias("vault_id"), "count")
    return rolled.select(level.alias("level"), "date", "vault_id", "count").unionByName(total)


def vault_day_failure_histogram(readings: DataFrame) -> DataFrame:
    """How many vault-days saw each number of failures."""
    per_day = count_rows(failed_rows(readings), "date", "vault_id")
    return (per_day.groupBy(F.col("count").alias("failures"))
            .agg(F.count(F.lit(1)).alias("vault_days")))


def model_failure_share(readings: DataFrame) -> DataFrame:
    """Each model's share of failed rows and the cumulative share in ranking
    order (a Pareto view).

    The running sum is a window over the per-model counts, whose size is
    bounded by the model list, so the single ordered partition it needs is
    small whatever the data volume.
    """
    counts = failures_by_model(readings)
    everything = Window.partitionBy()
    ordered = Window.orderBy(*ranking_order("model"))
    total = F.sum("count").over(everything)
    return (counts.withColumn("position", F.row_number().over(ordered))
            .withColumn("share", F.col("count") / total)
            .withColumn("cumulative_share",
                        F.sum("count").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
                        / total)
            .select(F.col("position").cast("int"), "model", "count", "share",
                    "cumulative_share"))


# Grouping ids of the three sets in failure_summaries; a set bit marks a
# column that is aggregated away (date is the high bit, model the low one).
_VAULT_DAY_SET = 1
_VAULT_SET = 5
_MODEL_SET = 6


def failure_summaries(readings: DataFrame) -> DataFrame:
    """Failed-row counts per (day, vault), per vault (with its sorted model
    set) and per model, from one scan and one shuffle.

    A grouping-sets aggregation replaces three separate aggregations, so the
    readings are read once however many of the three reports are needed.
    The result is small: one row per vault-day with failures, per vault and
    per model.
    """
    return (failed_rows(readings)
            .groupingSets([["date", "vault_id"], ["vault_id"], ["model"]],
                          "date", "vault_id", "model")
            .agg(F.count(F.lit(1)).alias("count"), sorted_model_set().alias("models"),
                 F.grouping_id().alias("_set")))


def vault_daily_failures_from(summaries: DataFrame,
                              counts: Sequence[int] = DEFAULT_COUNTS) -> DataFrame:
    """The vault-day report taken from :func:`failure_summaries`."""
    per_day = summaries.where(F.col("_set") == _VAULT_DAY_SET)
    return (per_day.where(F.col("count").isin(list(counts)))
            .select("date", "vault_id", F.lit(1).alias("failure"), "count"))


def top_failing_models_from(summaries: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The top-k models taken from :func:`failure_summaries`."""
    return top_k(summaries.where(F.col("_set") == _MODEL_SET).select("model", "count"),
                 "model", k)


def top_vaults_with_models_from(summaries: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The top-k vaults with model sets taken from :func:`failure_summaries`."""
    per_vault = summaries.where(F.col("_set") == _VAULT_SET).select(
        "vault_id", "count", "models")
    return top_k(per_vault, "vault_id", k).where(F.col("vault_id").isNotNull())

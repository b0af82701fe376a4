"""Approximate answers from mergeable sketches, computed in one scan.

Each sketch is built per task and merged after the shuffle, so its memory is
fixed by its accuracy parameter, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterstat.operators.latest import latest_readings
from platterstat.operators.quantiles import DEFAULT_ACCURACY, QUARTILES, approx_quantiles
from platterstat.session import checkpointed

FREQUENT_SHARE = 0.05


def approx_distinct_drives_by_model(readings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct serials per model (HyperLogLog++, relative error ``rsd``)."""
    usable = readings.where(F.col("serial_number").isNotNull() & F.col("model").isNotNull())
    return usable.groupBy("model").agg(
        F.approx_count_distinct("serial_number", rsd).alias("drives"))


def approx_drives_by_vault_day(readings: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Estimated distinct serials reporting per day and vault."""
    usable = readings.where(F.col("serial_number").isNotNull() & F.col("vault_id").isNotNull()
                            & F.col("date").isNotNull())
    return usable.groupBy("date", "vault_id").agg(
        F.approx_count_distinct("serial_number", rsd).alias("drives"))


def approx_hours_quartiles_by_model(readings: DataFrame,
                                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate hours quartiles per model at each drive's latest reading."""
    latest = latest_readings(readings).where(F.col("model").isNotNull())
    grouped = latest.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        approx_quantiles("s9_power_on_hours", QUARTILES, accuracy).alias("_q"))
    return grouped.select("model", "rows", F.col("_q")[0].alias("p25"),
                          F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def frequent_models_sketch(readings: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Models holding at least ``share`` of all readings, with their counts.

    Each task sends one partial count per model, so one pass and a small
    shuffle give exact counts; the total is summed from them.
    """
    counts = checkpointed(readings.groupBy("model").agg(F.count(F.lit(1)).alias("count")))
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("model").isNotNull() & (F.col("count") >= total * F.lit(share)))

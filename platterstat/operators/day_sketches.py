"""Daily sketches of a fleet that answer questions about any span of days.

Each day is reduced to three values: its number of readings, a quantile sketch of
power-on hours (KLL) and a distinct-count sketch of its drives (HyperLogLog). They
take a few kilobytes a day and merge in any combination, so the readings themselves
are read only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the quantile sketch; ranks are off by less than 1 % of the readings.
HOURS_SKETCH_SIZE = 800
#: Log2 of the distinct-count sketch's size; counts are mostly within 2 %.
DRIVES_SKETCH_BITS = 12
_QUARTILES = {"q1_hours": 0.25, "median_hours": 0.5, "q3_hours": 0.75}


def day_sketches(readings: DataFrame) -> DataFrame:
    """One row per day: ``date, readings, hours, drives``; undated readings are left out."""
    return readings.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.kll_sketch_agg_double("s9_power_on_hours", HOURS_SKETCH_SIZE).alias("hours"),
        F.hll_sketch_agg("serial_number", DRIVES_SKETCH_BITS).alias("drives"))


def summarize_spans(sketches: DataFrame, span: Column) -> DataFrame:
    """Readings, distinct drives and quartiles of hours for each value of ``span``.

    ``span`` is computed from ``date``, such as its week, or a constant for one summary
    of all given days. Quartiles are NULL where no reading has hours.
    """
    merged = sketches.groupBy(span.alias("span")).agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("drives")).alias("drives"),
        F.kll_merge_agg_double("hours", HOURS_SKETCH_SIZE).alias("hours"))
    known = F.kll_sketch_get_n_double("hours") > 0
    return merged.select("span", "readings", "drives", *[
        F.when(known, F.kll_sketch_get_quantile_double("hours", F.lit(p))).alias(name)
        for name, p in _QUARTILES.items()])

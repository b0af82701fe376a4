"""Checks on the wrapped-union columns of the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterstat.sources.readings import WRAPPED_COLUMNS


def wrapped_union_anomalies(stored: DataFrame) -> DataFrame:
    """Per wrapped column: NULL structs, values in the wrong branch, empty
    structs and NaN hours.

    All counts come from one aggregation over the stored (unflattened)
    table; the single result row is then split into one row per column.
    """
    aggs = []
    for name in WRAPPED_COLUMNS:
        c = F.col(name)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{name}__null_struct"),
            F.count(F.when(c.isNotNull() & c.member0.isNull() & c.member1.isNotNull(), 1))
            .alias(f"{name}__other_branch"),
            F.count(F.when(c.isNotNull() & c.member0.isNull() & c.member1.isNull(), 1))
            .alias(f"{name}__null_value"),
            (F.count(F.when(F.isnan(c.member0), 1)) if name == "s9_power_on_hours"
             else F.lit(0).cast("bigint")).alias(f"{name}__nan_value"),
        ]
    counts = stored.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("column_name"),
                     *[F.col(f"{name}__{m}").alias(m)
                       for m in ("null_struct", "other_branch", "null_value", "nan_value")])
            for name in WRAPPED_COLUMNS]
    return counts.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")

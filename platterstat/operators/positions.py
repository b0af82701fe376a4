"""Numbering all rows of a result in order, over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterstat.session import checkpointed

# monotonically_increasing_id puts the task index above the low 33 bits.
ROW_BITS = 33


def with_position(rows: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``rows`` with their place (from 1) in ``order`` as a last column.

    Rows are range-partitioned and numbered within each task; adding the number of
    rows in all earlier tasks gives the place. Rows that tie get different places in
    any order. An empty input gives an empty result.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Materialised once: the sizes and the places must come from the same numbers.
    numbered = checkpointed(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                            .withColumn("_id", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_task", F.shiftright("_id", ROW_BITS))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (numbered.groupBy("_task").agg(F.count(F.lit(1)).alias("_size"))
              .select("_task", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")))
    in_task = F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (numbered.join(starts, "_task")
            .select(*rows.columns, (F.col("_start") + in_task + 1).alias(name)))

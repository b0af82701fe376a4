"""Percentiles of power-on hours, approximate and exact.

``approx_quantiles`` uses Spark's mergeable percentile sketch: it runs as a
partial aggregate on every task, returns a value that occurs in the input,
and its rank error is at most n / accuracy.

``exact_nearest_rank`` returns, for each group, the value at position
ceil(p * n) of its n non-NULL values sorted ascending, without holding any
group in one task: equal values are counted first, so a frequent value is one
row; the different values are range-partitioned on (group, value), so a large
group spreads over many tasks; and a small per-(task, group) count table tells
which tasks hold the wanted positions. Only their values are added up in order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterstat.session import checkpointed

DEFAULT_ACCURACY = 10000
QUARTILES = (0.25, 0.5, 0.75)


def approx_quantiles(value: str, probs: Sequence[float] = QUARTILES,
                     accuracy: int = DEFAULT_ACCURACY) -> F.Column:
    """One array column with an approximate percentile per entry of ``probs``.

    A single sketch serves all the percentages.
    """
    return F.percentile_approx(value, list(probs), accuracy)


def exact_nearest_rank(df: DataFrame, keys: Sequence[str], value: str,
                       probs: Sequence[float], names: Sequence[str],
                       partitions: int | None = None) -> DataFrame:
    """Nearest-rank percentiles per group, exactly.

    Returns one row per group with at least one non-NULL value: the ``keys``
    and one column per name, holding the value at ascending position
    ceil(p * n). Groups whose values are all NULL are absent, so callers
    left-join their group list to get NULL percentiles for them.
    """
    keys = list(keys)
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_cnt"))
               .repartitionByRange(partitions, *keys, "_v")
               .withColumn("_task", F.spark_partition_id()))
    # Materialise once in the shared checkpoint folder: a value must stay with
    # its task for the count table and the final lookup.
    counted = checkpointed(counted)
    group = Window.partitionBy(*keys)
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counted.groupBy("_task", *keys).agg(F.sum("_cnt").alias("_cnt"))
              .withColumn("_n", F.sum("_cnt").over(group))
              .withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0))))
    wanted = F.array(*[
        F.struct(F.lit(name).alias("name"),
                 (F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(float(p)))) - F.col("_before"))
                 .alias("pos"))
        for p, name in zip(probs, names)])
    # Positions are counted from the start of the block from here on.
    block_key = ["_task", *keys]
    targets = (blocks.withColumn("_wanted", F.filter(
                   wanted, lambda t: (t["pos"] > 0) & (t["pos"] <= F.col("_cnt"))))
               .where(F.size("_wanted") > 0)
               .select("_wanted", *[F.col(c).alias(f"_of_{c}") for c in block_key]))
    same_block = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in block_key]
    upto = F.sum("_cnt").over(Window.partitionBy(*block_key).orderBy("_v"))
    picked = (counted.join(targets, same_block, "inner")
              .withColumn("_upto", upto)
              .select(*keys, "_v", "_upto", "_cnt", F.explode("_wanted").alias("_t"))
              .where((F.col("_t.pos") <= F.col("_upto"))
                     & (F.col("_t.pos") > F.col("_upto") - F.col("_cnt"))))
    return (picked.groupBy(*keys)
            .agg(*[F.max(F.when(F.col("_t.name") == name, F.col("_v"))).alias(name)
                   for name in names]))


def nearest_rank_position(p: float, n: int) -> int:
    """Position ceil(p * n), at least 1, used by the exact percentiles."""
    return max(1, math.ceil(p * n))

"""How improbable failure counts are, given how many drives there were to fail."""

from __future__ import annotations

import math
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from platterstat.session import checkpointed

# The functions below travel to the executors with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def poisson_at_least(n: int, mean: float) -> float:
    """The probability that a Poisson variable is ``n`` or more.

    The terms are summed from ``n`` away from the mean, so that a tiny probability
    keeps all its digits instead of being what is left of one.
    """
    if n <= 0:
        return 1.0
    if mean <= 0:
        return 0.0
    upper = n > mean
    k = n if upper else n - 1
    total = term = 1.0
    while term > total * 1e-17:
        term *= mean / (k + 1) if upper else k / mean
        total += term
        k += 1 if upper else -1
    first = n if upper else n - 1
    part = math.exp(first * math.log(mean) - mean - math.lgamma(first + 1) + math.log(total))
    return min(part, 1.0) if upper else max(1.0 - part, 0.0)


@F.arrow_udf(DoubleType())
def chance_of_at_least(counts: pa.Array, means: pa.Array) -> pa.Array:
    return pa.array([None if n is None or mean is None else poisson_at_least(n, mean)
                     for n, mean in zip(counts.to_pylist(), means.to_pylist())], pa.float64())


def vault_failure_incidents(readings: DataFrame) -> DataFrame:
    """Vault-days with failures, and the chance of as many if drives failed at the fleet's rate everywhere.

    A drive counts once per vault and day, however often it is repeated. Rows
    without a drive, vault or day are left out.
    """
    keys = ["date", "vault_id"]
    drives = readings.where("serial_number IS NOT NULL AND vault_id IS NOT NULL AND date IS NOT NULL").groupBy(
        *keys, "serial_number").agg(F.coalesce(F.max((F.col("failure") == 1).cast("int")), F.lit(0)).alias("failed"))
    days = checkpointed(drives.groupBy(*keys).agg(F.count("*").alias("drives"), F.sum("failed").alias("failures")))
    n_drives, n_failures = days.agg(F.sum("drives"), F.sum("failures")).first()
    expected = F.col("drives") * F.lit((n_failures or 0) / (n_drives or 1))
    return days.where("failures > 0").withColumn("expected", expected).withColumn(
        "chance", chance_of_at_least("failures", "expected"))

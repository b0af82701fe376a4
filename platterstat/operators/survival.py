"""Kaplan-Meier survival of drive models against power-on hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterstat.operators.latest import dated_readings


def survival_observations(readings: DataFrame) -> DataFrame:
    """One observation per drive with a model: its latest reading's hours and
    whether that reading is a failure.

    Among rows of the latest day the one with most hours wins, then a
    failure over others, then the least model. The ``row_number() == 1``
    filter is applied per task before the shuffle (WindowGroupLimit), so
    only one candidate row per drive and task is exchanged.
    """
    usable = dated_readings(readings).where(F.col("model").isNotNull())
    order = Window.partitionBy("serial_number").orderBy(
        F.col("date").desc(), F.col("s9_power_on_hours").desc_nulls_last(),
        F.when(F.col("failure") == 1, 0).otherwise(1), F.col("model").asc())
    first = (usable.withColumn("_rn", F.row_number().over(order))
             .where(F.col("_rn") == 1))
    return (first.where(F.col("s9_power_on_hours") >= 0)
            .select("model", F.col("s9_power_on_hours").alias("t"),
                    (F.col("failure") == 1).cast("int").alias("event")))


def survival_by_model(readings: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per model at every time with at least one event.

    Observations are first counted per (model, time), so the per-model
    windows run over distinct times only. ``at_risk`` is the number of
    observations with time >= t (a reverse running sum); the survival is the
    running product of (1 - events / at_risk), taken as exp of a running sum
    of logs and forced to 0 once a factor is 0.
    """
    obs = survival_observations(readings)
    per_time = obs.groupBy("model", "t").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("event").cast("bigint").alias("events"))
    from_top = Window.partitionBy("model").orderBy(F.col("t").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    with_risk = per_time.withColumn("at_risk", F.sum("_n").over(from_top))
    event_times = with_risk.where(F.col("events") > 0)
    factor = F.lit(1.0) - F.col("events") / F.col("at_risk")
    upto = Window.partitionBy("model").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    scored = (event_times
              .withColumn("_zero", F.sum(F.when(factor <= 0, 1).otherwise(0)).over(upto))
              .withColumn("_logs", F.sum(F.when(factor > 0, F.log(factor)).otherwise(0.0))
                          .over(upto)))
    survival = F.when(F.col("_zero") > 0, F.lit(0.0)).otherwise(F.exp("_logs"))
    return scored.select("model", F.col("t").alias("hours"),
                         F.col("at_risk").cast("bigint"), "events", survival.alias("survival"))

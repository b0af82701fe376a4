"""The risk that a running drive fails within days, learned from its SMART values."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterstat.session import checkpointed
from platterstat.sources.versioned import VersionedTable

ATTRIBUTES = ("s5_reallocated_sector_count", "s9_power_on_hours", "s194_temperature_celsius")
HORIZON_DAYS = 7
#: Weight of the squared feature weights beside the mean log loss.
PENALTY = 1e-4


def drive_days(typed: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``serial_number, date, failed``, the attributes and ``fails_soon`` for each drive and day of typed drop lines."""
    days = typed.where("serial_number IS NOT NULL AND date IS NOT NULL").groupBy("serial_number", "date").agg(
        F.coalesce(F.max("failure") == 1, F.lit(False)).alias("failed"), *(F.max(name).alias(name) for name in ATTRIBUTES))
    later = Window.partitionBy("serial_number").orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    next_failure = F.min(F.when(F.col("failed"), F.col("date"))).over(later)
    return days.withColumn("fails_soon", F.coalesce(F.datediff(next_failure, "date") <= horizon, F.lit(False)))


def judged_days(days: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The days whose outcome is known: without a failure, and ``horizon`` days before the last date."""
    last = days.agg(F.max("date")).first()[0]
    return days.where(~F.col("failed") & (F.col("date") <= F.date_sub(F.lit(last).cast("date"), horizon)))


def _known(name: str) -> Column:
    value = F.col(name).cast("double")
    return F.when(value >= 0, F.log1p(value))


def fit_risk_model(judged: DataFrame, models: VersionedTable) -> int:
    """Fit a logistic regression to judged drive-days and save it as a new version
    of ``models``: one row per term with its ``weight``, ``mean`` and ``deviation``.

    If all outcomes are the same, the only term is that outcome, as ``constant``.
    """
    spark = judged.sparkSession
    stats = judged.agg(F.avg(F.col("fails_soon").cast("double")), *(
        measure(_known(name)) for name in ATTRIBUTES for measure in (F.avg, F.stddev_pop))).first()
    rate, scales = stats[0], list(zip(stats[1::2], stats[2::2]))
    if rate in (None, 0.0, 1.0):
        terms = [("constant", rate, None, None)]
    else:
        scaled = judged.select(F.col("fails_soon").cast("double").alias("label"), *(
            _scaled(name, *scale).alias(name) for name, scale in zip(ATTRIBUTES, scales)))
        rows = checkpointed(VectorAssembler(inputCols=list(ATTRIBUTES), outputCol="features").transform(scaled).select(
            "label", "features"))
        # The library halves the penalty.
        fitted = LogisticRegression(regParam=2 * PENALTY, standardization=False, tol=1e-14, maxIter=500).fit(rows)
        terms = [("intercept", float(fitted.intercept), None, None),
                 *((name, float(weight), *scale) for name, weight, scale in zip(ATTRIBUTES, fitted.coefficients, scales))]
    return models.commit({"data": spark.createDataFrame(terms, "term string, weight double, mean double, deviation double")})


def _scaled(name: str, mean: float | None, deviation: float | None) -> Column:
    """The attribute in deviations from the mean; 0 if it is unknown or never differs."""
    return F.coalesce((_known(name) - F.lit(mean)) / F.lit(deviation), F.lit(0.0)) if deviation else F.lit(0.0)


def score_drives(days: DataFrame, models: VersionedTable) -> DataFrame:
    """``serial_number, date, risk`` for each drive without a failure on its last day, by the newest saved model."""
    terms = {row["term"]: row for row in models.read().collect()}
    if "constant" in terms:
        risk = F.lit(terms["constant"]["weight"]).cast("double")
    else:
        margin = F.lit(terms["intercept"]["weight"])
        for name in ATTRIBUTES:
            margin += terms[name]["weight"] * _scaled(name, terms[name]["mean"], terms[name]["deviation"])
        risk = 1 / (1 + F.exp(-margin))
    latest = days.groupBy("serial_number").agg(F.max_by(F.struct("date", "failed", *ATTRIBUTES), "date").alias("last"))
    return latest.select("serial_number", "last.*").where(~F.col("failed")).select("serial_number", "date", risk.alias("risk"))

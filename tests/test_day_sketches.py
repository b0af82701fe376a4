"""Merged daily sketches stay close to exact results for any span of days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platterstat.operators.day_sketches import day_sketches, summarize_spans
from platterstat.plans import nightly
from platterstat.sources.readings import read_readings


@pytest.mark.parametrize("days", ["true", "day(date) <= 9", "day(date) in (3, 17)"])
def test_spans_are_within_their_bounds(spark, sf_medium, days):
    readings = read_readings(spark, sf_medium).where("date IS NOT NULL")
    found = summarize_spans(day_sketches(readings).where(days), F.lit(1)).first()
    span = readings.where(days).toPandas()
    assert found.readings == len(span) > 0
    assert found.drives == pytest.approx(span.serial_number.nunique(), rel=0.06)
    hours = span.s9_power_on_hours.dropna()
    for value, rank in ((found.q1_hours, 0.25), (found.median_hours, 0.5), (found.q3_hours, 0.75)):
        assert (hours < value).mean() - 0.01 <= rank <= (hours <= value).mean() + 0.01


def test_weeks(spark, sf_medium):
    weeks = nightly.weekly_fleet_summary(spark, sf_medium).collect()
    exact = read_readings(spark, sf_medium).where("date IS NOT NULL").groupBy(
        F.date_trunc("week", "date").cast("date")).count().collect()
    assert {(w.week, w.readings) for w in weeks} == {tuple(row) for row in exact}

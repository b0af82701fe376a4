"""Drives day by day: one clean row per drive and day, and where drives stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterstat.functions import day_before_t, int_text
from platterstat.operators.raw_quality import drop_day, without_padding
from platterstat.sources.readings import READING_COLUMNS

#: What a drive keeps from day to day, so that gaps can be filled.
LASTING_COLUMNS = ("model", "capacity_bytes", "vault_id")
LOCATION = ("datacenter", "vault_id", "pod_id", "pod_slot_num")


def clean_drive_days(readings: DataFrame) -> DataFrame:
    """One row per drive and day of flat ``readings``, repeats resolved and gaps filled.

    A column takes the greatest value that the drive's rows of the day have, so a
    failure in any of them is kept. A missing model, capacity or vault comes from
    the nearest earlier day that has one, else from the nearest later day. Rows
    without a serial number or day are left out.
    """
    capacity = F.when(F.col("capacity_bytes") >= 0, F.col("capacity_bytes"))
    keys = ["serial_number", "date"]
    days = readings.where("serial_number IS NOT NULL AND date IS NOT NULL").withColumn("capacity_bytes", capacity).groupBy(
        *keys).agg(*(F.max(name).alias(name) for name in READING_COLUMNS if name not in keys))
    drive = Window.partitionBy("serial_number").orderBy("date")
    later = drive.rowsBetween(1, Window.unboundedFollowing)
    filled = {name: F.coalesce(F.last(name, ignorenulls=True).over(drive), F.first(name, ignorenulls=True).over(later))
              for name in LASTING_COLUMNS}
    return days.select(*(filled.get(name, F.col(name)).alias(name) for name in READING_COLUMNS))


def drive_location_history(raw: DataFrame) -> DataFrame:
    """The stays of each drive at a chassis slot, from raw drop lines.

    A stay is a longest run of reported days at one place. Of several lines for a
    drive and day, the one of the latest drop counts. Lines without a day, serial
    number or full place are left out, and end no stay.
    """
    place = F.struct(F.col("datacenter"), int_text("vault_id").alias("vault_id"), int_text("pod_id", "int").alias("pod_id"),
                     int_text("pod_slot_num", "int").alias("pod_slot_num"))
    lines = raw.select(without_padding(F.col("serial_number")).alias("serial_number"), day_before_t("date").alias("date"),
                       place.alias("place"), F.struct(drop_day("file_name"), "file_name", "line_no").alias("delivery"))
    whole = " AND ".join(["serial_number <> ''", "date IS NOT NULL", *(f"place.{name} IS NOT NULL" for name in LOCATION)])
    days = lines.where(whole).groupBy("serial_number", "date").agg(F.max_by("place", "delivery").alias("place"))
    drive = Window.partitionBy("serial_number").orderBy("date")
    moved = F.coalesce((F.col("place") != F.lag("place").over(drive)).cast("int"), F.lit(0))
    stays = days.withColumn("moved", moved).withColumn("stay", F.sum("moved").over(drive)).groupBy(
        "serial_number", "stay", "place").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    last = F.max("stay").over(Window.partitionBy("serial_number"))
    return stays.select("serial_number", "place.*", "first_day", "last_day", (F.col("stay") == last).alias("is_latest"))

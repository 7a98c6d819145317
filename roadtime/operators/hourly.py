"""Hourly link statistics kept as text: selection of average rows and typing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.functions.scalars import parse_number, parse_whole_number

WHOLE_DAY = "0.0 - 30.0"


def hourly_averages(raw: DataFrame) -> DataFrame:
    """Rows whose stat is exactly 'AVG' and whose hour is not the whole-day
    marker; NULL in either drops the row. The filter runs on the raw text,
    before any cast."""
    return raw.where((F.col("stat") == "AVG") & (F.col("hour") != WHOLE_DAY))


def type_hourly(raw: DataFrame) -> DataFrame:
    """Text to numbers: link and hour as whole numbers cut toward zero, the
    rest as doubles; text that is not a number becomes NULL."""
    return raw.select(parse_whole_number("link").alias("link"),
                      parse_whole_number("hour").alias("hour"),
                      parse_number("length").alias("length"),
                      parse_number("freespeed").alias("freespeed"),
                      parse_number("capacity").alias("capacity"),
                      parse_number("volume").alias("volume"),
                      parse_number("traveltime").alias("traveltime"))


def hourly_averages_typed(raw: DataFrame) -> DataFrame:
    return type_hourly(hourly_averages(raw))


def calibration_gap(typed: DataFrame, profile: DataFrame) -> DataFrame:
    """Hourly averages from the statistics next to those from traversals."""
    tt_ok = F.when(~F.isnan("traveltime"), F.col("traveltime"))
    left = (typed.where(F.col("link").isNotNull() & F.col("hour").isNotNull())
            .groupBy(F.col("link").cast("bigint").alias("link_id"), "hour")
            .agg(F.avg(tt_ok).alias("hourly_avg"), F.max("volume").alias("hourly_volume")))
    right = profile.select("link_id", "hour", F.col("avg_travel_time").alias("traversal_avg"),
                           F.col("volume").alias("traversal_volume"))
    return (left.join(right, ["link_id", "hour"], "inner")
            .select("link_id", "hour", "hourly_avg", "traversal_avg",
                    (F.col("traversal_avg") - F.col("hourly_avg")).alias("gap"),
                    "hourly_volume", "traversal_volume"))

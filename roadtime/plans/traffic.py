"""Traffic reports straight from traversals and the network: link windows,
free-flow baseline scoring, hourly profiles, rankings and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.functions.scalars import format_duration, to_flag, to_indicator
from roadtime.functions.windows import duration_seconds
from roadtime.operators import evaluation as ev
from roadtime.operators import traffic as tr
from roadtime.sources.tables import read_road_links, read_traversals


def link_window_travel_times(spark: SparkSession, tables_dir: str, window: int | str = 300) -> DataFrame:
    """Mean travel time of each link in each tumbling leave-time window (default
    five minutes) with the kind of road it is (length, capacity, lanes, speed)."""
    return tr.link_window_travel_times(read_traversals(spark, tables_dir),
                                       read_road_links(spark, tables_dir), duration_seconds(window))


def freeflow_errors(spark: SparkSession, tables_dir: str, window: int | str = 300) -> DataFrame:
    """Errors of the free-flow time as a prediction of every link window's mean
    travel time: the exact baseline for learned models."""
    return ev.score_freeflow(read_traversals(spark, tables_dir), read_road_links(spark, tables_dir),
                             duration_seconds(window))


def freeflow_metrics(spark: SparkSession, tables_dir: str, window: int | str = 300) -> DataFrame:
    """Network-wide RMSE, MSE, MAE and R squared of the free-flow prediction."""
    return ev.regression_metrics(freeflow_errors(spark, tables_dir, window))


def freeflow_metrics_by_link(spark: SparkSession, tables_dir: str, window: int | str = 300) -> DataFrame:
    """RMSE, MSE, MAE and R squared of the free-flow prediction per link."""
    return ev.regression_metrics(freeflow_errors(spark, tables_dir, window), by=["link_id"])


def worst_freeflow_windows(spark: SparkSession, tables_dir: str, k: int = 10,
                           window: int | str = 300) -> DataFrame:
    """The k windows with the largest absolute free-flow error."""
    return ev.worst_predictions(freeflow_errors(spark, tables_dir, window), k)


def best_freeflow_windows(spark: SparkSession, tables_dir: str, k: int = 10,
                          window: int | str = 300) -> DataFrame:
    """The k windows with the smallest absolute free-flow error."""
    return ev.best_predictions(freeflow_errors(spark, tables_dir, window), k)


def most_overpredicted_windows(spark: SparkSession, tables_dir: str, k: int = 10,
                               window: int | str = 300) -> DataFrame:
    """The k windows most over-predicted by free-flow time (lowest signed percent error)."""
    return ev.most_overpredicted(freeflow_errors(spark, tables_dir, window), k)


def most_underpredicted_windows(spark: SparkSession, tables_dir: str, k: int = 10,
                                window: int | str = 300) -> DataFrame:
    """The k windows most under-predicted by free-flow time (highest signed percent error)."""
    return ev.most_underpredicted(freeflow_errors(spark, tables_dir, window), k)


def scored_preview(spark: SparkSession, tables_dir: str, n: int = 50, window: int | str = 300) -> DataFrame:
    """A quick look at n scored free-flow windows, in no defined order."""
    return ev.preview(freeflow_errors(spark, tables_dir, window), n)


def duration_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traversal times as clock text HH:MM:SS.mmm (hours do not wrap at 24)."""
    t = read_traversals(spark, tables_dir)
    return t.select("link_id", "vehicle_id", "enter_time", "leave_time", "travel_time",
                    format_duration(F.col("enter_time") * 1000).alias("enter_clock"),
                    format_duration(F.col("leave_time") * 1000).alias("leave_clock"),
                    format_duration(F.col("travel_time") * 1000).alias("travel_clock"))


def travel_time_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each traversal has a positive travel time, as boolean and 0/1."""
    t = read_traversals(spark, tables_dir)
    moving = to_flag("travel_time")
    return t.select("link_id", "vehicle_id", "travel_time", moving.alias("moving"),
                    to_indicator(moving).alias("moving_indicator"))


def hourly_link_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly volume and min/mean/max travel time per link from traversals."""
    return tr.hourly_link_profile(read_traversals(spark, tables_dir))


def busiest_windows(spark: SparkSession, tables_dir: str, window: int | str = 300, k: int = 100) -> DataFrame:
    """The k link windows with the most traversal rows."""
    return tr.busiest_windows(read_traversals(spark, tables_dir), duration_seconds(window), k)


def slowest_links(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k links with the most total delay over their free-flow time."""
    return tr.slowest_links(read_traversals(spark, tables_dir), read_road_links(spark, tables_dir), k)


def network_time_profile(spark: SparkSession, tables_dir: str, window: int | str = 900) -> DataFrame:
    """Network-wide rows, active links and mean travel time per quarter hour."""
    return tr.network_time_profile(read_traversals(spark, tables_dir), duration_seconds(window))


def link_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-link day totals: rows, vehicles, mean travel time, span, free-flow time."""
    return tr.link_traffic_summary(read_traversals(spark, tables_dir), read_road_links(spark, tables_dir))


def multi_duration_window_aggregate(spark: SparkSession, tables_dir: str,
                                    durations: Sequence[int] = (100, 300, 900, 3600)) -> DataFrame:
    """Mean travel time per link window at several window lengths in one pass,
    for choosing the window length."""
    return tr.multi_duration_window_counts(read_traversals(spark, tables_dir),
                                           [int(duration_seconds(d)) for d in durations])


def congestion_ratios(spark: SparkSession, tables_dir: str, window: int | str = 300) -> DataFrame:
    """Observed mean travel time over free-flow time per link window."""
    return tr.congestion_ratios(read_traversals(spark, tables_dir), read_road_links(spark, tables_dir),
                                duration_seconds(window))


def congestion_episodes(spark: SparkSession, tables_dir: str, window: int | str = 300, threshold: float = 2) -> DataFrame:
    """When and for how long each link takes at least ``threshold`` times its free-flow time."""
    return tr.congestion_episodes(read_traversals(spark, tables_dir), read_road_links(spark, tables_dir),
                                  duration_seconds(window), threshold)


def link_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean speed of each link against its free speed: where and when
    traffic runs below the speed the network assumes."""
    return tr.link_speed_profile(read_traversals(spark, tables_dir), read_road_links(spark, tables_dir))

"""Traffic aggregates over traversals: link windows, hourly profiles, rankings.

All aggregates here are built-in Spark aggregates, so each runs as a
partial (map-side) aggregate, one shuffle on the grouping keys and a final
aggregate. A link that carries a large share of all rows therefore never
lands whole in one task: each map task first collapses its own rows of that
link to one partial row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtime.functions.scalars import is_finite
from roadtime.functions.windows import has_time, has_window, window_index, window_start_end


def _window_rows(traversals: DataFrame, seconds: int | float) -> DataFrame:
    """Rows with a usable leave_time and the index of their leave-time window."""
    return (traversals.where(has_window("leave_time"))
            .withColumn("window_idx", window_index("leave_time", seconds)))


def link_window_counts(traversals: DataFrame, seconds: int | float = 300) -> DataFrame:
    """Per link and non-empty tumbling leave-time window: n_rows and mean travel_time.

    Rows whose leave_time is NULL or NaN are left out; repeated rows count each
    time. travel_time is the mean of non-NULL values (NaN propagates).
    """
    grouped = (_window_rows(traversals, seconds)
               .groupBy("link_id", "window_idx")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("travel_time").alias("travel_time")))
    start, end = window_start_end("window_idx", seconds)
    return grouped.select("link_id", start.alias("window_start"), end.alias("window_end"),
                          "n_rows", "travel_time")


def link_window_travel_times(traversals: DataFrame, links: DataFrame,
                             seconds: int | float = 300) -> DataFrame:
    """Mean travel time per link window, with the link's attributes.

    ``links`` must hold one row per link_id. Windows of links missing from it
    are left out (inner join). The network side is small, so adaptive
    execution broadcasts it when its measured size is under the broadcast
    threshold and falls back to a sort-merge join otherwise.
    """
    windows = link_window_counts(traversals, seconds)
    attrs = links.select("link_id", "length", "capacity", "flow_capacity", "lanes", "free_speed")
    return (windows.join(attrs, "link_id", "inner")
            .select("link_id", "window_start", "window_end", "travel_time", "n_rows",
                    "length", "capacity", "flow_capacity", "lanes", "free_speed"))


def freeflow_times(links: DataFrame) -> DataFrame:
    """link_id and freeflow_time = length / free_speed where length is known and free_speed > 0."""
    return (links.where(F.col("length").isNotNull() & (F.col("free_speed") > 0) & ~F.isnan("free_speed"))
            .select("link_id", (F.col("length") / F.col("free_speed")).alias("freeflow_time")))


def hourly_link_profile(traversals: DataFrame) -> DataFrame:
    """Per link and hour (floor(leave_time / 3600)): volume and min/avg/max travel time."""
    return (_window_rows(traversals, 3600)
            .groupBy("link_id", F.col("window_idx").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("volume"),
                 F.min("travel_time").alias("min_travel_time"),
                 F.avg("travel_time").alias("avg_travel_time"),
                 F.max("travel_time").alias("max_travel_time")))


def ranked(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of ``df`` in ``order`` with a ``rank`` column 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its
    own best k and only those k-per-task rows meet in the final merge, so
    nothing unbounded reaches one task. Numbering runs on the k rows only.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def busiest_windows(traversals: DataFrame, seconds: int | float = 300, k: int = 100) -> DataFrame:
    """The k (link, window) pairs with the most rows; ties by link_id, then window start."""
    counts = (_window_rows(traversals, seconds)
              .groupBy("link_id", "window_idx").agg(F.count(F.lit(1)).alias("n_rows")))
    top = ranked(counts, [F.col("n_rows").desc(), F.col("link_id").asc(), F.col("window_idx").asc()], k)
    start, _ = window_start_end("window_idx", seconds)
    return top.select("rank", "link_id", start.alias("window_start"), "n_rows")


def slowest_links(traversals: DataFrame, links: DataFrame, k: int = 20) -> DataFrame:
    """The k links with the largest total delay over free-flow time.

    Delay is summed per link first (partial aggregate over the big table) and
    only then joined to the free-flow times, so the join sees one row per link.
    """
    per_link = (traversals.where(has_time("travel_time"))
                .groupBy("link_id")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("travel_time").alias("sum_tt")))
    joined = (per_link.join(freeflow_times(links), "link_id", "inner")
              .select("link_id", "n_rows", "freeflow_time",
                      (F.col("sum_tt") - F.col("n_rows") * F.col("freeflow_time")).alias("total_delay")))
    top = ranked(joined, [F.col("total_delay").desc(), F.col("link_id").asc()], k)
    return top.select("rank", "link_id", "n_rows", "freeflow_time", "total_delay")


def network_time_profile(traversals: DataFrame, seconds: int | float = 900) -> DataFrame:
    """Network-wide rows, distinct active links and mean travel time per window."""
    grouped = (_window_rows(traversals, seconds)
               .groupBy("window_idx")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.countDistinct("link_id").alias("n_links"),
                    F.avg("travel_time").alias("mean_travel_time")))
    start, end = window_start_end("window_idx", seconds)
    return grouped.select(start.alias("window_start"), end.alias("window_end"),
                          "n_rows", "n_links", "mean_travel_time")


def link_traffic_summary(traversals: DataFrame, links: DataFrame) -> DataFrame:
    """Per link over the whole table: rows, distinct vehicles, mean travel time,
    first enter and last leave (NULL and NaN ignored) and the free-flow time."""
    enter_ok = F.when(has_time("enter_time"), F.col("enter_time"))
    leave_ok = F.when(has_time("leave_time"), F.col("leave_time"))
    per_link = (traversals.groupBy("link_id")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.countDistinct("vehicle_id").alias("n_vehicles"),
                     F.avg("travel_time").alias("mean_travel_time"),
                     F.min(enter_ok).alias("first_enter"),
                     F.max(leave_ok).alias("last_leave")))
    return (per_link.join(freeflow_times(links), "link_id", "left")
            .select("link_id", "n_rows", "n_vehicles", "mean_travel_time",
                    "first_enter", "last_leave", "freeflow_time"))


def multi_duration_window_counts(traversals: DataFrame,
                                 durations: Sequence[int] = (100, 300, 900, 3600)) -> DataFrame:
    """link_window_counts at several window lengths from one scan.

    Each row is expanded once per length before the partial aggregate, so the
    table is read and shuffled once for all lengths.
    """
    if not durations:
        raise ValueError("at least one window length is needed")
    lengths = F.array(*[F.lit(int(d)) for d in durations])
    rows = (traversals.where(has_window("leave_time"))
            .select("link_id", "travel_time", "leave_time", F.explode(lengths).alias("duration_s")))
    grouped = (rows.groupBy("duration_s", "link_id",
                            F.floor(F.col("leave_time") / F.col("duration_s")).alias("window_idx"))
               .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("travel_time").alias("travel_time")))
    return grouped.select(
        F.col("duration_s").cast("int").alias("duration_s"), "link_id",
        F.timestamp_seconds(F.col("window_idx") * F.col("duration_s")).alias("window_start"),
        F.timestamp_seconds((F.col("window_idx") + 1) * F.col("duration_s")).alias("window_end"),
        "n_rows", "travel_time")


def congestion_ratios(traversals: DataFrame, links: DataFrame, seconds: int | float = 300) -> DataFrame:
    """Observed mean travel time over free-flow time per link window."""
    windows = link_window_counts(traversals, seconds).where(F.col("travel_time").isNotNull())
    return (windows.join(freeflow_times(links), "link_id", "inner")
            .select("link_id", "window_start", "travel_time", "freeflow_time",
                    F.try_divide("travel_time", "freeflow_time").alias("congestion_ratio")))


def congestion_episodes(traversals: DataFrame, links: DataFrame, seconds: int | float = 300, threshold: float = 2) -> DataFrame:
    """Unbroken runs of windows of one link whose congestion ratio, rounded to
    9 decimals, is finite and at least ``threshold``: start, end, number of
    windows, and peak and mean ratio. Windows without traffic end a run."""
    congested = (congestion_ratios(traversals, links, seconds)
                 .where(is_finite("congestion_ratio") & (F.round("congestion_ratio", 9) >= threshold))
                 .withColumn("window_idx", F.round(F.unix_micros("window_start") / (seconds * 1e6)).cast("long")))
    place = F.row_number().over(Window.partitionBy("link_id").orderBy("window_idx"))
    runs = (congested.withColumn("run", F.col("window_idx") - place).groupBy("link_id", "run")
            .agg(F.min("window_idx").alias("first"), F.max("window_idx").alias("last"), F.count("*").cast("int").alias("n_windows"),
                 F.max("congestion_ratio").alias("peak_ratio"), F.avg("congestion_ratio").alias("mean_ratio")))
    return runs.select("link_id", window_start_end("first", seconds)[0].alias("episode_start"),
                       window_start_end("last", seconds)[1].alias("episode_end"), "n_windows", "peak_ratio", "mean_ratio")


def link_speed_profile(traversals: DataFrame, links: DataFrame) -> DataFrame:
    """Per link and hour of leave_time: rows with a positive travel time, their
    mean speed (length / travel_time), the link's free speed and the ratio of
    the two. Only links of the network with a known length take part; the
    per-(link, hour) sums are aggregated before the network is joined back."""
    attrs = links.select("link_id", "length", "free_speed").where(F.col("length").isNotNull())
    moving = (traversals.where(has_window("leave_time") & has_time("travel_time") & (F.col("travel_time") > 0))
              .select("link_id", F.floor(F.col("leave_time") / 3600).cast("int").alias("hour"),
                      (F.lit(1.0) / F.col("travel_time")).alias("inv_tt")))
    per_hour = moving.groupBy("link_id", "hour").agg(F.count(F.lit(1)).alias("n_rows"),
                                                     F.avg("inv_tt").alias("mean_inv_tt"))
    joined = per_hour.join(attrs, "link_id", "inner")
    speed = F.col("length") * F.col("mean_inv_tt")
    ratio = F.when(F.col("free_speed") > 0, speed / F.col("free_speed"))
    return joined.select("link_id", "hour", "n_rows", speed.alias("mean_speed"), "free_speed",
                         ratio.alias("speed_ratio"))

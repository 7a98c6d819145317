"""Approximate per-group statistics with mergeable sketches.

Both aggregates merge partial sketches map-side, so a hot link is summarised
by every task separately and only small sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.functions.windows import has_time, has_window, window_index


def travel_time_quantiles(traversals: DataFrame, quantiles=(0.5, 0.9, 0.95), accuracy: int = 10000) -> DataFrame:
    """Per link: exact n_rows and approximate quantiles of travel_time.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most n / accuracy.
    """
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = (traversals.where(has_time("travel_time"))
           .groupBy("link_id")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.percentile_approx("travel_time", qs, accuracy).alias("_q")))
    return agg.select("link_id", "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_vehicles_per_hour(traversals: DataFrame) -> DataFrame:
    """Per link and hour of leave_time: n_rows and the number of distinct
    non-NULL vehicle ids.

    Groups are small, so exact counts take less memory than sketches would.
    Rows of one vehicle are merged first, which spreads a busy link over tasks.
    """
    hour = window_index("leave_time", 3600).cast("int").alias("hour")
    per_vehicle = traversals.where(has_window("leave_time")).groupBy("link_id", hour, "vehicle_id").agg(F.count("*").alias("n"))
    return per_vehicle.groupBy("link_id", "hour").agg(F.sum("n").alias("n_rows"), F.count("vehicle_id").alias("n_vehicles"))

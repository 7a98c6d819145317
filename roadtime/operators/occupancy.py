"""How many vehicles are on a link at a given moment.

A usable traversal occupies its link over ``[enter_time, leave_time)``. The
number of usable rows occupying link n at time t equals

    #(enters on n at or before t) - #(leaves on n at or before t)

so every lookup is a running sum over the link's +1/-1 events, read at t
(an as-of lookup). Spark has no as-of join, so lookups are answered by a
sweep: events, of which enters are lookups too, are partitioned by (link, time
bucket) and ordered by time, events of equal time counting together, and a
running sum is read at each lookup. Each bucket starts from an offset row
carrying the sum of all earlier buckets (a small per-(link, bucket) table),
so a link with a large share of all rows is split into many independent
partitions instead of one.

No interval self-join is used anywhere: the cost is one sort of events
per bucket, not a product of rows per link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtime.functions.windows import has_time
from roadtime.operators.neighbour_traffic import BUCKET_SECONDS, SLICE_ROWS, neighbour_occupancy
from roadtime.schema import DEFAULT_LEVELS
from roadtime.session import written

DEFAULT_BUCKET_SECONDS = 600
_TRAVERSAL_COLUMNS = ["link_id", "vehicle_id", "travel_time", "enter_time", "leave_time"]


def usable_traversals(traversals: DataFrame) -> DataFrame:
    """Distinct rows with link_id, enter_time and leave_time neither NULL nor NaN
    and enter_time <= leave_time. Filtering comes before the distinct so the
    dedup shuffle carries only usable rows."""
    ok = (F.col("link_id").isNotNull() & has_time("enter_time") & has_time("leave_time")
          & (F.col("enter_time") <= F.col("leave_time")))
    return traversals.select(*_TRAVERSAL_COLUMNS).where(ok).distinct()


def _bucket(time: Column, bucket_seconds: int | float) -> Column:
    return F.floor(F.least(F.greatest(time / F.lit(bucket_seconds), F.lit(-1e15)), F.lit(1e15)))


def vehicles_at_enter(stays: DataFrame, keys: list[str], bucket_seconds: int | float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``stays`` with vehicles_on_road: the other stays of equal ``keys`` with
    enter_time <= t < leave_time at its own enter time t."""
    def moves(time: str, net: int) -> DataFrame:
        return stays.select("*", _bucket(F.col(time), bucket_seconds).alias("_b"), F.col(time).alias("_t"), F.lit(net).cast("long").alias("_net"))

    # A row's enter is both an event and the moment at which it is counted.
    enters, leaves = moves("enter_time", 1), moves("leave_time", -1).select(*keys, "_b", "_t", "_net")
    totals = enters.select(leaves.columns).unionByName(leaves).groupBy(*keys, "_b").agg(F.sum("_net").alias("_net"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_b", F.sum("_net").over(before).alias("_net")).where("_net != 0")
    # Rows of equal time count together; offsets, without a time, come first.
    until_now = Window.partitionBy(*keys, "_b").orderBy(F.col("_t").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (enters.unionByName(leaves, allowMissingColumns=True).unionByName(offsets, allowMissingColumns=True)
             .withColumn("occupied", F.sum("_net").over(until_now)).where("enter_time is not null"))
    own = F.when(F.col("enter_time") < F.col("leave_time"), 1).otherwise(0)
    return swept.select(*stays.columns, (F.col("occupied") - own).cast("double").alias("vehicles_on_road"))


def link_occupancy(traversals: DataFrame, bucket_seconds: int | float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every usable row with vehicles_on_road: the other usable rows on its link
    with enter_time <= t < leave_time at its own enter time t."""
    return vehicles_at_enter(usable_traversals(traversals), ["link_id"], bucket_seconds)


def occupancy_peaks(occupancy: DataFrame) -> DataFrame:
    """Per link and hour of enter time: rows, peak and mean occupancy."""
    return (occupancy.groupBy("link_id", F.floor(F.col("enter_time") / 3600).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("vehicles_on_road").alias("peak_vehicles"),
                 F.avg("vehicles_on_road").alias("mean_vehicles")))


def traversal_features(traversals: DataFrame, neighbours: DataFrame, levels: int = DEFAULT_LEVELS,
                       probe_links: DataFrame | None = None, bucket_seconds: float = BUCKET_SECONDS,
                       areas: DataFrame | None = None, slice_rows: int = SLICE_ROWS, totals_only: bool = False, vehicles: bool = True) -> DataFrame:
    """Usable rows with vehicles_on_road and neighbour_veh: 6 statistics per
    direction and level of the neighbours' occupancy at the row's enter time
    (idle neighbours count 0, empty levels give 0).

    ``probe_links`` (a ``link_id`` column) limits the output to rows of those
    links; occupancy still counts the traffic of every link, so a cohort's
    features cost only the cohort's own rows. ``slice_rows`` bounds what one task
    holds. It does not change the result, nor do ``bucket_seconds`` and ``areas``
    (link_id, area), by default compact ones, which copy little traffic between
    tasks. With ``totals_only``, neighbour_veh holds just the totals. Without
    ``vehicles`` there is no vehicle_id, the widest column to store and shuffle.
    """
    usable = usable_traversals(traversals)
    usable = written(usable if vehicles else usable.drop("vehicle_id"), "usable-traversals")
    wanted = usable if probe_links is None else usable.join(probe_links.select("link_id"), "link_id", "left_semi")
    found = neighbour_occupancy(usable.select("link_id", "enter_time", "leave_time"), wanted.withColumnRenamed("enter_time", "t"),
                                neighbours, levels, bucket_seconds, areas, slice_rows, totals_only).withColumnRenamed("t", "enter_time")
    own = F.when(F.col("enter_time") < F.col("leave_time"), 1).otherwise(0)
    return found.select(*usable.columns, (F.col("occupied") - own).cast("double").alias("vehicles_on_road"), "neighbour_veh")

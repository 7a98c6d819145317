"""Occupancy of neighbouring links, by time and area of the network.

Links are dealt to compact areas. A task gets one area for a slice of time: the
lookups made on its links, the neighbour lists of those links, and the traffic
of just the links that these lists name. Since most neighbours of a link are in
its own area, few tasks need the same traffic. Spark counts these rows first
and cuts time so that slices hold about equally many. More traffic on the same
network makes more slices, not larger ones. The lookups of all neighbours happen
inside the task, in NumPy, and are never shuffled.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from roadtime.schema import DIRECTIONS, STATS
from roadtime.session import written

N_STATS = len(STATS)
# Time steps, of which a task gets as many in a row as hold about SLICE_ROWS rows.
BUCKET_SECONDS = 60
SLICE_ROWS = 200_000
AREA_LINKS = 2000
# Steps in which areas grow around their first links, by all levels of neighbours at once.
AREA_STEPS = 12
# Lookups answered at once within a task, and counts of vehicles held for them.
CHUNK_LOOKUPS = 5000
CHUNK_COUNTS = 1_000_000


def _segment_stats(values: np.ndarray, seg: np.ndarray, n_segments: int) -> np.ndarray:
    """(n_segments, 6) Total, Min, Max, Median, Avg, Std of ``values``, whole
    numbers from 0, per segment id (``seg`` non-decreasing); empty segments give zeros."""
    out = np.zeros((n_segments, N_STATS))
    if len(values) == 0:
        return out
    # One integer key sorts by (segment, value) and leaves every segment where it is.
    base = seg.astype(np.int64) * (int(values.max()) + 1)
    v = (np.sort(base + values.astype(np.int64)) - base).astype(np.float64)
    starts = np.flatnonzero(np.concatenate([[True], seg[1:] != seg[:-1]]))
    ids = seg[starts]
    counts = np.diff(np.concatenate([starts, [len(v)]]))
    total = np.add.reduceat(v, starts)
    mean = total / counts
    dev = v - np.repeat(mean, counts)
    std = np.sqrt(np.add.reduceat(dev * dev, starts) / counts)
    lo = starts + (counts - 1) // 2
    hi = starts + counts // 2
    out[ids] = np.column_stack([total, v[starts], v[starts + counts - 1], (v[lo] + v[hi]) / 2.0, mean, std])
    return out


def _numbers(texts: pa.ChunkedArray) -> np.ndarray:
    """All whole numbers of a column of texts such as ``3,1,4``."""
    return np.fromstring(",".join(filter(None, texts.to_pylist())), dtype=np.int64, sep=",")


def area_stats(traffic: pa.Table, lookups: pa.Table, n_codes: int, totals_only: bool = False) -> pa.Table:
    """``lookups`` with own and neighbour occupancy, for one area and slice of time.

    ``traffic`` has stays (link_id, enter_time, leave_time), with a null for a time
    outside the slice, and with ``net`` how many vehicles a link carries into the
    slice. Rows with ``sizes`` are no traffic but a link's
    ``neighbours``, with their number per direction and level, both as text. ``totals_only`` gives
    just the total per direction and level.
    """
    listed = traffic["sizes"].is_valid()
    lists, moves = traffic.filter(listed), traffic.filter(pc.invert(listed))
    enters, leaves, carried = (moves.filter(moves[c].is_valid()) for c in ("enter_time", "leave_time", "net"))
    time = np.concatenate([enters["enter_time"].to_numpy(), leaves["leave_time"].to_numpy(), np.full(len(carried), -np.inf)])
    net = np.concatenate([np.ones(len(enters)), -np.ones(len(leaves)), carried["net"].to_numpy()])
    by_time = np.argsort(time, kind="stable")
    time, net = time[by_time], net[by_time]
    active, place = np.unique(np.concatenate([m["link_id"].to_numpy() for m in (enters, leaves, carried)])[by_time], return_inverse=True)
    width = len(active) + 1  # the last place is for links without traffic

    def placed(links: np.ndarray) -> np.ndarray:
        found = np.searchsorted(active, links)
        return np.where(np.append(active, 0)[found] == links, found, width - 1) if len(active) else np.full(len(links), width - 1)

    owners = lists["link_id"].to_numpy()
    order = np.argsort(owners)
    sizes = _numbers(lists["sizes"])
    length = sizes.reshape(len(owners), n_codes).sum(axis=1)
    neighbours, start = placed(_numbers(lists["neighbours"])), np.cumsum(length) - length
    codes = np.repeat(np.tile(np.arange(n_codes), len(owners)), sizes)

    # Every link and time is looked up once, in the order of time.
    own_link, own_time = lookups["link_id"].to_numpy(), lookups["t"].to_numpy()
    times, time_of = np.unique(own_time, return_inverse=True)
    key, row_of = np.unique(time_of * len(owners) + np.searchsorted(owners, own_link, sorter=order), return_inverse=True)
    moment, link = key // len(owners), order[key % len(owners)]
    own_place = placed(owners)[link]

    occupied, stats = np.zeros(len(key)), np.zeros((len(key), n_codes * (1 if totals_only else N_STATS)))
    now, seen, step = np.zeros(width), 0, max(1, min(CHUNK_LOOKUPS, CHUNK_COUNTS // width))
    for a in range(0, len(key), step):
        m, own = moment[a:a + step], link[a:a + step]
        moments = times[m[0]:m[-1] + 1]
        # Vehicles on each link at each of these moments: those before and the running sum of events.
        until = np.searchsorted(time, moments[-1], side="right")
        events = np.searchsorted(moments, time[seen:until]) * width + place[seen:until]
        counts = np.bincount(events, net[seen:until], len(moments) * width).astype(np.float64, copy=False).reshape(len(moments), width)
        counts[0] += now
        counts = np.cumsum(counts, axis=0)
        now, seen = counts[-1], until
        row = (m - m[0]) * width
        occupied[a:a + step] = counts.ravel()[row + own_place[a:a + step]]
        pairs = length[own]
        lookup = np.repeat(np.arange(len(own)), pairs)
        pair = np.arange(pairs.sum()) + np.repeat(start[own] - np.cumsum(pairs) + pairs, pairs)
        value = counts.ravel()[row[lookup] + neighbours[pair]]
        segment, segments = lookup * n_codes + codes[pair], len(own) * n_codes
        found = np.bincount(segment, value, segments) if totals_only else _segment_stats(value, segment, segments)
        stats[a:a + step] = found.reshape(len(own), -1)
    each = pa.array(np.arange(lookups.num_rows + 1, dtype=np.int32) * stats.shape[1], pa.int32())
    return (lookups.drop_columns(["area", "slice"]).append_column("occupied", pa.array(occupied[row_of]))
            .append_column("neighbour_veh", pa.ListArray.from_arrays(each, pa.array(stats[row_of].ravel()))))


def compact_areas(neighbours: DataFrame, area_links: int = AREA_LINKS) -> DataFrame:
    """(link_id, area): areas of about ``area_links`` links that are near each other.

    Some links, chosen by a hash, start an area each. Links join the area that
    reaches them first. Those that none reaches are dealt by hash. A network of
    fewer than two areas is one.
    """
    links = neighbours.select("link_id").distinct()
    n_areas = links.count() // area_links
    if n_areas < 2:
        return links.withColumn("area", F.lit(0).cast("long"))
    newest = links.where(F.pmod(F.xxhash64("link_id"), F.lit(area_links)) == 0).withColumn("area", F.col("link_id"))
    reached = newest = written(newest, "areas")
    for _ in range(AREA_STEPS):
        near = (neighbours.join(newest, "link_id").groupBy(F.col("neighbour_id").alias("link_id"))
                .agg(F.min_by("area", F.struct("level", F.xxhash64("area"))).alias("area")))
        newest = written(near.join(reached, "link_id", "left_anti"), "areas")
        if newest.isEmpty():
            break
        reached = reached.unionByName(newest)
    rest = F.pmod(F.xxhash64("link_id"), F.lit(n_areas)) - n_areas
    return written(links.join(reached, "link_id", "left").withColumn("area", F.coalesce("area", rest)), "areas")


def _slices(lookups: DataFrame, traffic: DataFrame, slice_rows: int) -> DataFrame:
    """(area, b, slice, asked): consecutive time steps of an area, joined to slices.

    Both inputs have (area, b, n). A slice ends once it holds ``slice_rows`` lookups
    and traffic rows. ``asked`` counts the lookups of the whole slice.
    """
    steps = (lookups.select("area", "b", "n", F.col("n").alias("asked")).unionByName(traffic.select("area", "b", "n", F.lit(0).cast("long").alias("asked")))
             .groupBy("area", "b").agg(F.sum("n").alias("n"), F.sum("asked").alias("asked")))
    before = F.sum("n").over(Window.partitionBy("area").orderBy("b")) - F.col("n")
    steps = steps.withColumn("slice", F.floor(before / slice_rows))
    return steps.select("area", "b", "slice", F.sum("asked").over(Window.partitionBy("area", "slice")).alias("asked"))


def neighbour_occupancy(stays: DataFrame, lookups: DataFrame, neighbours: DataFrame, levels: int, bucket_seconds: float = BUCKET_SECONDS,
                        areas: DataFrame | None = None, slice_rows: int = SLICE_ROWS, totals_only: bool = False) -> DataFrame:
    """``lookups`` (link_id, t and any other columns) with ``occupied`` and ``neighbour_veh``.

    ``stays`` has (link_id, enter_time, leave_time); ``neighbours`` has (link_id,
    direction, level, neighbour_id). Times may be any number, infinite ones
    included. ``areas`` (link_id, area) says which links are handled together; links
    that it does not name form one more area. ``stays`` and ``lookups`` are read
    several times, so they should be stored.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    areas = compact_areas(neighbours) if areas is None else areas
    n_codes = len(DIRECTIONS) * levels

    def bucket(time: str) -> Column:
        return F.floor(F.least(F.greatest(F.col(time) / bucket_seconds, F.lit(-1e15)), F.lit(1e15)))

    code = F.when(F.col("direction") == DIRECTIONS[0], 0).otherwise(levels) + F.col("level") - 1
    listed = F.array_sort(F.collect_list(F.struct(code.cast("int").alias("code"), "neighbour_id")))
    sizes = F.transform(F.sequence(F.lit(0), F.lit(n_codes - 1)), lambda k: F.size(F.filter("n.code", lambda c: c == k)))
    # Only links that are asked for, so that a few links need little traffic.
    lists = written(lookups.select("link_id").distinct().join(areas, "link_id", "left")
                    .join(neighbours.groupBy("link_id").agg(listed.alias("n")), "link_id", "left")
                    .select(F.coalesce("area", F.lit(-1)).cast("long").alias("area"), "link_id", F.coalesce("n.neighbour_id", F.array().cast("array<long>")).alias("neighbours"),
                            F.when(F.col("n").isNull(), F.array_repeat(F.lit(0), n_codes)).otherwise(sizes).alias("sizes")), "neighbour-lists")
    named = written(lists.select("area", F.explode(F.array_append("neighbours", F.col("link_id"))).alias("link_id")).distinct(), "named-links")

    lookups = lookups.join(lists.select("link_id", "area"), "link_id").withColumn("b", bucket("t"))
    stays = stays.join(named, "link_id").withColumns({"b": bucket("enter_time"), "last": bucket("leave_time")})
    slices = written(_slices(lookups.groupBy("area", "b").agg(F.count("*").alias("n")),
                             stays.select("area", F.explode(F.array("b", "last")).alias("b")).groupBy("area", "b").agg(F.count("*").alias("n")), slice_rows), "slices")
    asked = slices.where("asked > 0").select("area", "slice").distinct()

    stays = (stays.join(slices.select("area", "b", "slice"), ["area", "b"])
             .join(slices.select("area", F.col("b").alias("last"), F.col("slice").alias("last_slice")), ["area", "last"]))
    # Most stays end in the slice that they start in and are sent as one row.
    never = F.lit(None).cast("double")
    whole = F.array(F.struct("slice", "enter_time", "leave_time"))
    halves = F.array(F.struct("slice", "enter_time", never.alias("leave_time")),
                     F.struct(F.col("last_slice").alias("slice"), never.alias("enter_time"), "leave_time"))
    moves = stays.select("area", "link_id", F.inline(F.when(F.col("slice") == F.col("last_slice"), whole).otherwise(halves)))
    carried = (stays.where("last_slice > slice").select("area", "link_id", F.explode(F.sequence(F.col("slice") + 1, "last_slice")).alias("slice"))
               .groupBy("area", "link_id", "slice").agg(F.count("*").cast("int").alias("net")))
    # Lists go to the tasks as text, since Spark takes long to pack many rows with an array column for Python.
    texts = {c: F.array_join(F.col(c).cast("array<string>"), ",") for c in ("neighbours", "sizes")}
    traffic = (moves.unionByName(carried, allowMissingColumns=True).join(asked, ["area", "slice"], "left_semi")
               .unionByName(lists.join(asked, "area").withColumns(texts), allowMissingColumns=True))
    traffic = traffic.select(*(F.col(c).alias(c) for c in traffic.columns))  # columns of its own, apart from those of lookups

    lookups = lookups.join(slices.select("area", "b", "slice"), ["area", "b"]).drop("b")
    kept = [f for f in lookups.schema if f.name not in ("area", "slice")]
    schema = StructType([*kept, StructField("occupied", DoubleType()), StructField("neighbour_veh", ArrayType(DoubleType()))])

    def run(traffic: pa.Table, lookups: pa.Table) -> pa.Table:
        return area_stats(traffic, lookups, n_codes, totals_only)

    return traffic.groupBy("area", "slice").cogroup(lookups.groupBy("area", "slice")).applyInArrow(run, schema)

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadtime.operators import network as nw
from roadtime.operators import occupancy as oc
from roadtime.operators import neighbour_traffic as nt
from roadtime.operators.neighbour_traffic import _slices

TRAV = "link_id bigint, vehicle_id string, travel_time double, enter_time double, leave_time double"
LINKS = ("link_id bigint, from_node bigint, to_node bigint, length double, capacity double, "
         "flow_capacity double, lanes double, free_speed double")


def brute_force_occupancy(rows):
    """Count, for every usable distinct row, the other usable rows on its link
    with enter <= t < leave at t = its enter time."""
    usable = {r for r in rows if r[0] is not None and _ok(r[3]) and _ok(r[4]) and r[3] <= r[4]}
    out = {}
    for r in usable:
        t = r[3]
        out[r] = sum(1 for s in usable if s != r and s[0] == r[0] and s[3] <= t < s[4])
    return out


def _ok(x):
    return x is not None and x == x


def random_rows(seed, n=300, links=(1, 2, 3, 4)):
    """Made-up traversals on a few links, with deliberately broken rows appended."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        link = rng.choice(links)
        enter = float(rng.randint(0, 400))
        dur = float(rng.choice([0, 0, 1, 5, 20, 60, 130]))
        rows.append((link, f"v{i % 17}", dur, enter, enter + dur))
    # odd rows: exact repeats, NULL and NaN times, reversed, fractional times
    rows += rows[:10]
    rows += [(1, "x", 1.0, None, 5.0), (2, "y", 1.0, 3.0, float("nan")), (3, "z", 1.0, 9.0, 2.0),
             (4, None, 0.5, 10.25, 10.75), (4, "w", 7.0, 599.5, 606.5)]
    return rows


def test_worked_example(spark):
    rows = [(1, "a", 10.0, 0.0, 10.0), (1, "b", 15.0, 5.0, 20.0), (1, "c", 5.0, 10.0, 15.0),
            (1, "d", 2.0, 10.0, 12.0)]
    got = {r.vehicle_id: r.vehicles_on_road for r in oc.link_occupancy(spark.createDataFrame(rows, TRAV)).collect()}
    assert got == {"a": 0.0, "b": 1.0, "c": 2.0, "d": 2.0}


@pytest.mark.parametrize("bucket", [7, 50, 600])
def test_occupancy_equals_brute_force(spark, bucket):
    rows = random_rows(1)
    want = brute_force_occupancy(rows)
    got = oc.link_occupancy(spark.createDataFrame(rows, TRAV), bucket).collect()
    got = {(r.link_id, r.vehicle_id, r.travel_time, r.enter_time, r.leave_time): r.vehicles_on_road for r in got}
    assert got == want


def _network(spark):
    # A small grid with a hub node so levels and empty levels both occur.
    rows = [(1, 10, 20, 50.0, 1.0, 1.0, 1.0, 5.0), (2, 20, 30, 50.0, 1.0, 1.0, 1.0, 5.0),
            (3, 20, 40, 50.0, 1.0, 1.0, 1.0, 5.0), (4, 30, 10, 50.0, 1.0, 1.0, 1.0, 5.0),
            (5, 40, 50, 50.0, 1.0, 1.0, 1.0, 5.0)]
    return spark.createDataFrame(rows, LINKS)


def brute_force_neighbour_stats(rows, neighbours, levels=5):
    usable = {r for r in rows if r[0] is not None and _ok(r[3]) and _ok(r[4]) and r[3] <= r[4]}

    def occ(link, t):
        return sum(1 for s in usable if s[0] == link and s[3] <= t < s[4])

    out = {}
    for r in usable:
        vals = []
        for d in ("OutLinks", "InLinks"):
            for k in range(1, levels + 1):
                v = np.array([occ(n, r[3]) for (lk, dd, kk, n) in neighbours if lk == r[0] and dd == d and kk == k],
                             dtype=float)
                if len(v) == 0:
                    vals += [0.0] * 6
                else:
                    vals += [v.sum(), v.min(), v.max(), float(np.median(v)), v.mean(), v.std()]
        out[r] = vals
    return out


@pytest.mark.parametrize("own_areas", [True, False])
def test_neighbour_occupancy_equals_brute_force(spark, own_areas):
    rows = random_rows(2, n=250, links=(1, 2, 3, 4, 5, 99))
    # one leaves in the far future and one never does
    rows += [(2, "far", 1.0, 50.0, 1e13), (3, "never", 1.0, 60.0, float("inf"))]
    links = _network(spark)
    nbrs = nw.link_neighbours(links, 5)
    neighbours = [tuple(r) for r in nbrs.collect()]
    want = brute_force_neighbour_stats(rows, neighbours)
    feats = oc.traversal_features(spark.createDataFrame(rows, TRAV), nbrs, 5, bucket_seconds=7, slice_rows=60,
                                  areas=links.select("link_id", (F.col("link_id") % 3).alias("area")) if own_areas else None)
    got = {(r.link_id, r.vehicle_id, r.travel_time, r.enter_time, r.leave_time): list(r.neighbour_veh)
           for r in feats.collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-9), key


def test_totals_alone_equal_those_among_all_statistics(spark):
    rows = spark.createDataFrame(random_rows(6, n=200, links=(1, 2, 3, 4, 5)), TRAV)
    nbrs = nw.link_neighbours(_network(spark), 5)
    every = oc.traversal_features(rows, nbrs, 5).withColumn("neighbour_veh", F.expr("transform(sequence(0, 9), k -> neighbour_veh[6 * k])"))
    totals = oc.traversal_features(rows, nbrs, 5, totals_only=True)
    assert every.exceptAll(totals).count() == 0 and totals.exceptAll(every).count() == 0


def test_more_traffic_makes_more_slices_not_larger_ones(spark):
    """One busy hour, with ten times as many rows in the second case."""
    largest = []
    for rows in (3000, 30000):
        steps = spark.range(60).select(F.lit(0).alias("area"), F.col("id").alias("b"), F.lit(rows // 120).cast("long").alias("n"))
        sliced = _slices(steps, steps, 1000).join(steps, ["area", "b"]).groupBy("slice").agg((2 * F.sum("n")).alias("n")).collect()
        assert len(sliced) == rows // 1000
        largest.append(max(r.n for r in sliced))
    assert max(largest) <= 1500


def test_areas_name_little_traffic_twice(spark):
    """Two long roads whose link ids alternate: ranges of ids would name nearly every link several times."""
    rows = [(i, (i % 2) * 10**6 + i, (i % 2) * 10**6 + i + 2, 50.0, 1.0, 1.0, 1.0, 5.0) for i in range(800)]
    nbrs = nw.link_neighbours(spark.createDataFrame(rows, LINKS), 5).localCheckpoint()
    areas = nt.compact_areas(nbrs, 50).localCheckpoint()
    assert areas.count() == areas.select("link_id").distinct().count() == 800
    named = nbrs.join(areas, "link_id").select("area", "neighbour_id").distinct().count()
    assert named < 2 * 800


def test_lookups_go_on_while_nothing_moves(spark, monkeypatch):
    """Lookups are answered a few at a time, some without any event since the last."""
    monkeypatch.setattr(nt, "CHUNK_LOOKUPS", 1)
    rows = [(1, "a", 100.0, 0.0, 100.0), (2, "b", 0.0, 50.0, 50.0), (2, "c", 0.0, 60.0, 60.0), (3, "d", 5.0, 200.0, 205.0)]
    nbrs = nw.link_neighbours(_network(spark), 1)
    got = {r.vehicle_id: r.neighbour_veh for r in oc.traversal_features(spark.createDataFrame(rows, TRAV), nbrs, 1, totals_only=True).collect()}
    assert got == {"a": [0.0, 0.0], "b": [0.0, 1.0], "c": [0.0, 1.0], "d": [0.0, 0.0]}


def test_buckets_do_not_change_results(spark):
    rows = random_rows(3, n=200, links=(1, 2, 3, 4, 5))
    nbrs = nw.link_neighbours(_network(spark), 5)
    df = spark.createDataFrame(rows, TRAV)
    a = oc.traversal_features(df, nbrs, 5, bucket_seconds=3)
    b = oc.traversal_features(df, nbrs, 5, bucket_seconds=1000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restricting_to_some_links_keeps_their_values(spark):
    rows = random_rows(4, n=200, links=(1, 2, 3, 4, 5))
    nbrs = nw.link_neighbours(_network(spark), 5)
    df = spark.createDataFrame(rows, TRAV)
    ids = spark.createDataFrame([(2,), (5,)], "link_id bigint")
    some = oc.traversal_features(df, nbrs, 5, bucket_seconds=50, probe_links=ids)
    every = oc.traversal_features(df, nbrs, 5, bucket_seconds=50).where("link_id IN (2, 5)")
    assert some.exceptAll(every).count() == 0 and every.exceptAll(some).count() == 0


def test_far_off_times_count_like_any_other(spark):
    rows = [(1, "a", 10.0, 0.0, 1e13), (1, "b", 15.0, 5.0, float("inf")), (1, "c", 5.0, 1e12, 2e12)]
    got = {r.vehicle_id: r.vehicles_on_road for r in oc.link_occupancy(spark.createDataFrame(rows, TRAV)).collect()}
    assert got == {"a": 0.0, "b": 1.0, "c": 2.0}


def test_features_can_leave_out_the_vehicles(spark):
    rows = spark.createDataFrame(random_rows(7, n=200, links=(1, 2, 3, 4, 5)), TRAV)
    nbrs = nw.link_neighbours(_network(spark), 5)
    named = oc.traversal_features(rows, nbrs, 5, bucket_seconds=7, slice_rows=60).drop("vehicle_id")
    unnamed = oc.traversal_features(rows, nbrs, 5, bucket_seconds=7, slice_rows=60, vehicles=False)
    assert named.exceptAll(unnamed).count() == 0 and unnamed.exceptAll(named).count() == 0


def test_a_stay_within_a_slice_is_one_row():
    """A stay has both of its times in one row, or only the one that lies in the slice."""
    stays = pa.table({"link_id": [1, 1, 2], "enter_time": [0.0, None, None], "leave_time": [9.0, 4.0, None], "net": pa.array([None, None, 2], pa.int32()),
                      "neighbours": pa.array([None] * 3, pa.string()), "sizes": pa.array([None] * 3, pa.string())})
    lists = pa.table({"link_id": [1], "enter_time": pa.array([None], pa.float64()), "leave_time": pa.array([None], pa.float64()), "net": pa.array([None], pa.int32()),
                      "neighbours": ["2"], "sizes": ["1,0"]})
    lookups = pa.table({"area": [0, 0], "slice": [0, 0], "link_id": [1, 1], "t": [0.0, 5.0]})
    got = nt.area_stats(pa.concat_tables([stays, lists]), lookups, 2, totals_only=True)
    assert got["occupied"].to_pylist() == [1.0, 0.0] and got["neighbour_veh"].to_pylist() == [[2.0, 0.0], [2.0, 0.0]]


def test_enters_are_not_summed_apart_from_their_rows(spark):
    """Own occupancy sends each row once with its enter; a sum per link and moment would send it once more."""
    plan = oc.link_occupancy(spark.createDataFrame(random_rows(8, n=50), TRAV))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(link_id#\d+L?, time#", plan)

"""Turns, trips, fastest routes and congestion episodes on small networks made up for the tests."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from roadtime.operators import routes
from roadtime.operators import traffic as tr

VISITS = "link_id bigint, vehicle_id string, travel_time double, enter_time double, leave_time double"
LINKS = "link_id bigint, from_node bigint, to_node bigint, length double, free_speed double"


def network(spark):
    # 1 leads to 2 and 3, both lead to 4; 5 stands alone and has no speed.
    return spark.createDataFrame([(1, 0, 1, 100.0, 10.0), (2, 1, 2, 50.0, 10.0), (3, 1, 2, 80.0, 10.0), (4, 2, 3, 10.0, 10.0),
                                  (5, 8, 9, 10.0, None)], LINKS)


def test_link_costs_prefer_observed_times(spark):
    rows = [(1, "a", 4.0, 0.0, 1.0), (1, "a", 8.0, 0.0, 1.0), (1, "a", -5.0, 0.0, 1.0), (1, "a", float("inf"), 0.0, 1.0), (2, "a", float("nan"), 0.0, 1.0)]
    got = {r.link_id: r.cost for r in routes.link_costs(spark.createDataFrame(rows, VISITS), network(spark)).collect()}
    assert got == {1: 6.0, 2: 5.0, 3: 8.0, 4: 1.0}


@pytest.mark.parametrize("doublings", [0, 2])
def test_fastest_times_equal_a_priority_queue_search(spark, doublings):
    random.seed(5)
    ends = {k: (random.randrange(25), random.randrange(25)) for k in range(60)}
    cost = {k: random.choice([0.0, 1.0, 2.5, 7.0]) for k in ends if k % 9}
    best, queue = {}, [(0.0, 0)]
    while queue:
        time, link = heapq.heappop(queue)
        if link in best:
            continue
        best[link] = time
        for k in cost:
            if ends[k][0] == ends[link][1] and k != link:
                heapq.heappush(queue, (time + cost[k], k))
    links = spark.createDataFrame([(k, a, b) for k, (a, b) in ends.items()], "link_id bigint, from_node bigint, to_node bigint")
    costs = spark.createDataFrame(list(cost.items()), "link_id bigint, cost double")
    got = {r.link_id: r.travel_time for r in routes.fastest_times(links, costs, 0, doublings).collect()}
    assert len(got) > 10 and got == {k: t for k, t in best.items() if k != 0}


def test_a_link_outside_the_network_reaches_nothing(spark):
    links = network(spark)
    costs = links.select("link_id", F.lit(1.0).alias("cost"))
    assert routes.fastest_times(links, costs, 99).count() == 0
    assert routes.busiest_link(spark.createDataFrame([], VISITS), links) == 1
    assert routes.busiest_link(spark.createDataFrame([], VISITS), links.limit(0)) is None


def test_episodes_end_at_gaps_and_free_windows(spark):
    # Free-flow time of link 1 is 10 seconds.
    rows = [(1, "a", time, 0.0, window * 300.0) for window, time in [(0, 20.0), (1, 40.0), (2, 19.0), (3, 30.0), (5, 20.0), (6, float("inf"))]]
    got = tr.congestion_episodes(spark.createDataFrame(rows, VISITS), network(spark))
    got = got.select(F.unix_seconds("episode_start"), F.unix_seconds("episode_end"), "n_windows", "peak_ratio", "mean_ratio")
    assert sorted(map(tuple, got.collect())) == [(0, 600, 2, 4.0, 3.0), (900, 1200, 1, 3.0, 3.0), (1500, 1800, 1, 2.0, 2.0)]

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtime.operators.areas import cut_pairs, following_pairs, network_areas, with_position

SCHEMA = "link_id long, from_node long, to_node long"


def street_grid(size, seed=None):
    """Two-way streets between the crossings of a square grid, numbered row by row or at random."""
    ends = [(a, b) for x in range(size) for y in range(size) for a, b in (((x, y), (x + 1, y)), ((x, y), (x, y + 1))) if max(b) < size]
    ends = [(a[0] * size + a[1], b[0] * size + b[1]) for a, b in ends]
    ends += [(b, a) for a, b in ends]
    ids = np.arange(len(ends)) if seed is None else np.random.default_rng(seed).permutation(10 * len(ends))[:len(ends)]
    return [(int(i), *e) for i, e in zip(ids, ends)]


def runs_of_ids(rows, n):
    ids = sorted(r[0] for r in rows)
    return {i: k * n // len(ids) for k, i in enumerate(ids)}


def cuts_by_hand(rows, area):
    return sum(area[a[0]] != area[b[0]] for a in rows for b in rows if a[0] != b[0] and a[2] == b[1])


@pytest.mark.parametrize("seed, n", [(1, 8), (None, 5)])
def test_grid_areas_are_compact_and_of_similar_size(spark, seed, n):
    rows = street_grid(11, seed)
    links = spark.createDataFrame(rows, SCHEMA)
    areas = network_areas(links, n)
    area = {r.link_id: r.area for r in areas.collect()}
    sizes = np.bincount(list(area.values()), minlength=n)
    cuts, by_id = cuts_by_hand(rows, area), cuts_by_hand(rows, runs_of_ids(rows, n))
    assert len(area) == len(rows) and len(sizes) == n and sizes.max() <= np.ceil(1.1 * len(rows) / n)
    assert cuts == cut_pairs(areas, following_pairs(links))
    assert cuts <= by_id and (seed is None or cuts <= 0.3 * by_id)


def test_odd_networks(spark):
    assert network_areas(spark.createDataFrame([], SCHEMA), 3).count() == 0
    apart = [(i, 2 * i, 2 * i + 1) for i in range(5)] + [(9, 50, 50), (10, 50, 51)]
    for n in (3, 20):
        found = [r.area for r in network_areas(spark.createDataFrame(apart, SCHEMA), n).collect()]
        assert len(found) == 7 and max(np.bincount(found)) <= -(-7 // n) + 1 and 0 <= min(found) and max(found) < n


def test_positions_have_no_gaps(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("x")).repartition(9)
    assert [r.position for r in with_position(rows, "x").orderBy("x").collect()] == list(range(1000))

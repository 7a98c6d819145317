import pytest

from roadtime.operators import network as nw
from roadtime.schema import neighbour_stat_names

LINKS = ("link_id bigint, from_node bigint, to_node bigint, length double, capacity double, "
         "flow_capacity double, lanes double, free_speed double")


@pytest.fixture()
def cycle(spark):
    # Links 1: a->b, 2: b->c, 3: b->d (a dead end) and 4: c->a.
    a, b, c, d = 10, 20, 30, 40
    rows = [(1, a, b, 100.0, 600.0, 0.5, 1.0, 10.0), (2, b, c, 200.0, 1200.0, 1.0, 2.0, 10.0),
            (3, b, d, 400.0, 600.0, 0.5, 1.0, 20.0), (4, c, a, 300.0, 600.0, 0.5, 1.0, 10.0),
            (4, c, a, 300.0, 600.0, 0.5, 1.0, 10.0)]
    return spark.createDataFrame(rows, LINKS).dropDuplicates(["link_id"])


def test_neighbour_levels(cycle):
    got = {(r.link_id, r.direction, r.level, r.neighbour_id) for r in nw.link_neighbours(cycle, 5).collect()}
    one = {(d, lv, n) for (lk, d, lv, n) in got if lk == 1}
    assert one == {("OutLinks", 1, 2), ("OutLinks", 1, 3), ("OutLinks", 2, 4),
                   ("InLinks", 1, 4), ("InLinks", 2, 2)}
    assert all(lk != n for (lk, _, _, n) in got)


def test_neighbour_statistics(cycle):
    links = cycle
    stats = nw.neighbour_attribute_stats(links, nw.link_neighbours(links, 5), 5)
    r = stats.where("link_id = 1 AND direction = 'OutLinks' AND level = 1 AND attribute = 'Length'").first()
    assert (r.n_values, r.total, r.min, r.max, r.median, r.avg, r.std) == (2, 600.0, 200.0, 400.0, 300.0, 300.0,
                                                                            100.0)
    empty = stats.where("link_id = 1 AND direction = 'OutLinks' AND level = 3").collect()
    assert len(empty) == 5 and all(e.n_values == 0 and e.total == 0.0 and e.std == 0.0 for e in empty)
    assert stats.count() == 4 * 2 * 5 * 5


def test_degrees_and_dead_ends(cycle):
    deg = {r.link_id: r for r in nw.node_degrees(cycle).collect()}
    d1 = deg[1]
    assert (d1.FromNode_InLinksSize, d1.FromNode_OutLinksSize, d1.FromNode_TotalLinksSize) == (1, 1, 2)
    assert (d1.ToNode_InLinksSize, d1.ToNode_OutLinksSize, d1.ToNode_TotalLinksSize) == (1, 2, 3)
    dead = {r.link_id: (r.has_successor, r.has_predecessor) for r in nw.dead_end_links(cycle).collect()}
    assert dead == {3: (False, True)}


def test_metadata_layout(cycle):
    meta = {r.link_id: r for r in nw.link_metadata(cycle, 5).collect()}
    names = neighbour_stat_names(5)
    row = meta[1]
    assert len(row.neighbour_stats) == 300 and len(row.flow_capacity_out_in_ratio) == 5
    assert row.neighbour_stats[names.index("L1_TotalLength_OutLinks")] == 600.0
    assert row.neighbour_stats[names.index("L1_StdLength_OutLinks")] == 100.0
    # Level 1 flow capacity: out (links 2, 3) 1.5, in (link 4) 0.5.
    assert row.flow_capacity_out_in_ratio[0] == pytest.approx(3.0)
    # Level 3 has no neighbours in either direction: ratio divisor 0 gives NULL, filled with 0.
    assert row.flow_capacity_out_in_ratio[2] == 0.0


def test_reach_counts_are_cumulative(cycle):
    rc = nw.neighbour_reach_counts(cycle, nw.link_neighbours(cycle, 5), 5)
    rows = sorted((r.level, r.at_level, r.within_level) for r in rc.where("link_id = 1 AND direction = 'OutLinks'")
                  .collect())
    assert rows == [(1, 2, 2), (2, 1, 3), (3, 0, 3), (4, 0, 3), (5, 0, 3)]

import random

import pytest

from roadtime.operators.structure import merged_roads, routable_groups

SCHEMA = "link_id long, from_node long, to_node long, length double, free_speed double"


def random_network(seed, nodes, links, two_way):
    chance = random.Random(seed)
    rows = []
    for _ in range(links):
        a, b = chance.randrange(nodes), chance.randrange(nodes)
        rows.append((a, b))
        if chance.random() < two_way:
            rows.append((b, a))
    chance.shuffle(rows)
    return [(7 * i + 3, a, b, float(i + 1), chance.choice([None, 0.0, 2.0, 4.0, 4.0, 4.0])) for i, (a, b) in enumerate(rows)]


def groups_by_hand(rows):
    reached = {}
    for i, _, to, *_ in rows:
        seen, open_links = set(), [to]
        while open_links:
            node = open_links.pop()
            for j, a, b, *_ in rows:
                if a == node and j not in seen:
                    seen.add(j)
                    open_links.append(b)
        reached[i] = seen
    group = {i: sorted({i} | {j for j in reached[i] if i in reached[j]}) for i in reached}
    largest = min((-len(g), g[0]) for g in group.values())[1]
    return sorted((i, g[0], len(g), g[0] == largest) for i, g in group.items())


@pytest.mark.parametrize("seed, two_way", [(1, 0.0), (2, 0.6)])
def test_groups_equal_a_search_from_every_link(spark, seed, two_way):
    rows = random_network(seed, 40, 50, two_way) + [(1, 900, 901, 1.0, 1.0), (2, 902, 902, 1.0, 1.0)]
    assert sorted(tuple(r) for r in routable_groups(spark.createDataFrame(rows, SCHEMA)).collect()) == groups_by_hand(rows)


def test_long_one_way_circle_and_no_links(spark):
    circle = [(i, i, (i + 1) % 60, 1.0, 1.0) for i in range(60)] + [(99, 5, 200, 1.0, 1.0)]
    found = {tuple(r)[1:] for r in routable_groups(spark.createDataFrame(circle, SCHEMA)).collect()}
    assert found == {(0, 60, True), (99, 1, False)}
    assert routable_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def roads_by_hand(rows):
    link = {r[0]: r for r in rows}
    ways = [(a[0], b[0]) for a in rows for b in rows if b[1] == a[2] and b[2] != a[1]]
    after = {a: b for a, b in ways if [w[0] for w in ways].count(a) == 1 and [w[1] for w in ways].count(b) == 1}
    roads, left = [], set(link)
    for start in [i for i in sorted(link) if i not in after.values()] + sorted(link):
        road = []
        while start in left:
            left.remove(start)
            road.append(start)
            start = after.get(start)
        if road:
            times = [link[i][3] / link[i][4] if link[i][4] else None for i in road]
            roads.append((min(road), road, len(road), link[road[0]][1], link[road[-1]][2], sum(link[i][3] for i in road), None if None in times else pytest.approx(sum(times))))
    return sorted(roads, key=lambda r: r[0])


@pytest.mark.parametrize("seed, two_way", [(3, 0.2), (4, 0.9)])
def test_roads_equal_following_every_link(spark, seed, two_way):
    rows = random_network(seed, 60, 45, two_way)
    rows += [(1000 + (7 * i) % 20, 500 + i, 500 + (i + 1) % 20, 1.0, 2.0) for i in range(20)]  # a closed loop
    rows += [(2000 + i, 600 + i, 601 + i, 1.0, 2.0) for i in range(33)]  # a long road
    found = sorted((tuple(r) for r in merged_roads(spark.createDataFrame(rows, SCHEMA)).collect()), key=lambda r: r[0])
    assert found == roads_by_hand(rows)

import numpy as np
import pytest

from roadtime.llm.lattice import nearest_and_next
from roadtime.llm.similar_vectors import similar_vectors


def grouped(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string").repartition(4)
    return sorted((tuple(r) for r in similar_vectors(df).collect()), key=str)


def grouped_by_hand(rows):
    vectors = np.array([v for _, v, *_ in rows])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    linked = vectors @ vectors.T >= 0.95
    component = np.arange(len(rows))
    while (least := np.where(linked, component, len(rows)).min(1)).tolist() != component.tolist():
        component = least
    return sorted([(i, int(linked[i].sum()) - 1, int(component[i]), bool(component[i] == i)) for i in range(len(rows))], key=str)


def around(random, centre, cosine, n):
    """Vectors at a given cosine from a centre."""
    off = random.normal(size=(n, len(centre)))
    off -= (off @ centre)[:, None] * centre
    return cosine * centre + np.sqrt(1 - cosine ** 2) * off / np.linalg.norm(off, axis=1)[:, None]


def test_copies_and_loose_clusters(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(5, 64))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    parts = [random.normal(size=(300, 64)), np.repeat(centres[:1], 300, 0), around(random, centres[0], 0.998, 400), around(random, centres[1], 0.99, 200),
             around(random, centres[2], 0.985, 150), around(random, centres[0], 0.955, 40)]
    vectors = np.vstack(parts)
    vectors *= random.uniform(0.1, 9, (len(vectors), 1))
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors[random.permutation(len(vectors))])]
    found, expected = grouped(spark, rows), grouped_by_hand(rows)
    links, all_links = sum(r[1] for r in found), sum(r[1] for r in expected)
    assert 0.995 * all_links <= links <= all_links
    assert all(a[1] <= b[1] for a, b in zip(found, expected))
    assert sum(a[2:] == b[2:] for a, b in zip(found, expected)) >= 0.99 * len(rows)


def test_recall_at_the_threshold(spark):
    random = np.random.default_rng(6)
    centres = random.normal(size=(400, 64))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    vectors = np.vstack([centres, *(around(random, c, 0.9501, 1) for c in centres)])
    found = grouped(spark, [(i, v.tolist(), None) for i, v in enumerate(vectors)])
    assert sum(r[1] for r in found) >= 0.95 * 800


def test_odd_vectors_and_ids(spark):
    rows = [(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [2.0, 4.1], ""), (5, [-1.0, -2.0], ""), (6, None, ""), (7, [], ""), (8, [0.0, 0.0], ""), (9, [1.0, None], ""),
            (10, [float("nan"), 1.0], ""), (11, [float("inf"), 1.0], ""), (12, [1.0], ""), (13, [1e300, 2e300], ""), (None, [5.0, -5.0], ""), (None, None, "")]
    alone = [(i, 0, i, True) for i in (5, 6, 7, 8, 9, 10, 11, 12, None, None)]
    assert grouped(spark, rows) == sorted([(1, 3, 1, True)] * 2 + [(None, 3, 1, False), (13, 3, 1, False)] + alone, key=str)


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [3.0, 4.0], "")]])
def test_nothing_to_compare(spark, rows):
    assert grouped(spark, rows) == [(i, 0, i, True) for i, *_ in rows]


def test_lattice_points_are_the_nearest():
    points = np.random.default_rng(1).normal(size=(300, 8))
    own, other, gap = nearest_and_next(points)
    near = np.array(np.meshgrid(*[[-1, 0, 1, 2]] * 4)).reshape(4, -1).T
    pairs = [np.hstack([a, b]) for a in near[::7] for b in near[::5]]
    lattice = np.array([p for p in pairs if p.sum() % 2 == 0])
    for shift in (0, 0.5):
        least = ((points[:, None] - lattice - shift) ** 2).sum(2).min(1)
        assert (((points - own) ** 2).sum(1) <= least + 1e-9).all()
    assert np.allclose(((points - other) ** 2).sum(1) - ((points - own) ** 2).sum(1), gap)
    assert (((own - other) ** 2).sum(1) >= 1.999).all()

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtime.llm import hard_negatives as module
from roadtime.llm.hard_negatives import exact_products, hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def mined_by_hand(rows):
    known = {}
    for i, vector, label, _ in rows:
        if None not in (i, vector, label) and vector and None not in vector and np.isfinite(vector).all():
            known[i] = min(known.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, (label, vector) in known.items()}
    found = []
    for a, (label, anchor) in whole.items():
        if a % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, (other, v) in whole.items() if i != a)
            for minus, p, _ in [s for s in scores if s[2] == label][:5]:
                fits = [(i, -s) for s, i, other in scores if other != label and -50 * minus <= -100 * s <= -95 * minus]
                found += [(a, p, rank, i, -minus, s) for rank, (i, s) in enumerate(fits[:3], 1)]
    return sorted(found)


def mined(spark, rows):
    return sorted(tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 50 == 0).collect())


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_equals_scoring_every_row(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "BLOCK_ROWS", 20)
    monkeypatch.setattr(module, "PACK_ANCHORS", 3)
    monkeypatch.setattr(module, "PACK_ZONES", 7)
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 8))
    vectors = (centres[random.integers(0, 12, 900)] + spread * random.normal(size=(900, 8))).round(2)
    rows = [(i, v.tolist(), int(random.integers(0, 4)), "own") for i, v in enumerate(vectors)]
    rows += rows[:40] + [(2000 + i, rows[50][1], i % 3, None) for i in range(60)]
    odd = [(3000, None, 1, ""), (3050, [1.0] * 8, None, ""), (3100, [float("nan")] * 8, 1, ""), (3150, [1.0] * 7 + [None], 1, ""), (None, [1.0] * 8, 1, ""), (3200, [0.0] * 8, 1, "")]
    assert mined(spark, rows + odd) == mined_by_hand(rows + odd)


def test_small_tables(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0, 0.0], 1, "")]) == []
    assert mined(spark, [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.9, 0.0], 2, "")]) == [(0, 1, 1, 2, 65536, 58880)]


def test_bounds_hold_and_skip_blocks():
    random = np.random.default_rng(5)
    anchors, rows = random.normal(size=(20, 6)), random.normal(size=(30, 6)) * 0.1 + random.normal(size=6)
    least, most = score_bounds(anchors, rows.min(0)[None], rows.max(0)[None])
    scores = anchors @ rows.T
    assert (least <= scores).all() and (scores <= most).all() and (most < np.abs(anchors).sum(1, keepdims=True) * np.abs(rows).max()).all()


def test_products_beyond_doubles():
    big = np.array([[2.0**31, 1.0]])
    assert exact_products(big, np.array([[2.0**30, 1.0]])).tolist() == [[2**61 + 1]]

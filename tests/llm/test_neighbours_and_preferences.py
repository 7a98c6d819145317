import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtime.llm.neighbours import choose_curves, nearest_vectors
from roadtime.llm.preferences import TURNS, format_preferences


def nearest(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


@pytest.mark.parametrize("spread", [0, 0.5, 1.5])
def test_recall_against_brute_force(spark, spread):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(2000, 32)) * np.exp(spread * random.normal(size=(2000, 1)))
    found, hit = nearest(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]), 0
    for q in range(0, 2000, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hit += len(set(np.argsort(-score)[:20]) & {i for i, _ in found[q]})
        assert len(found[q]) == 20
    assert hit / 2000 >= 0.9


def test_clusters_need_few_comparisons():
    random = np.random.default_rng(9)
    vectors = random.normal(size=(100, 32))[random.integers(0, 100, 8000)] + 0.1 * random.normal(size=(8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    curves, cells = choose_curves(vectors, 1.0, k=20, curves=4, reach=2, most_cells=200, recall=0.93, seed=3)
    assert len(curves) * 5 / cells < 0.2


def test_one_vector_may_be_far_longer_than_all_others(spark):
    vectors = np.random.default_rng(4).normal(size=(1000, 8))
    vectors[7] *= 1e200
    found, hit = nearest(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]), 0
    for q in range(0, 1000, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hit += len(set(np.argsort(-score)[:20]) & {i for i, _ in found[q]})
    assert hit / 1000 >= 0.9


def test_copies_and_unusable_vectors(spark):
    odd = [(100, None), (120, [0.0, 0.0]), (140, [1.0, None]), (160, [1.0, float("nan")]), (180, [float("inf"), 1.0]), (200, [1.0])]
    found = nearest(spark, [(i, [1.0, 2.0]) for i in range(90)] + odd)
    assert set(found) == {0, 20, 40, 60, 80}
    assert [i for i, _ in found[20]] == [*range(20)] and {s for _, s in found[20]} == {5.0}
    assert [i for i, _ in nearest(spark, [(0, [1.0]), (1, [2.0]), (2, [3.0])])[0]] == [2, 1]
    assert nearest(spark, []) == {}


def test_preference_pairs(spark):
    start = [("system", "Be kind."), ("user", "Hi <|end|>")]  # made-up chat turns
    pairs = [(1, [*start, ("assistant", "Hello"), ("user", "Bye"), ("assistant", None)], [*start, ("assistant", "No")]),
             (2, None, start), (3, start, start), (4, [(None, "x")], [])]
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(pairs, f"pair_id long, chosen {TURNS}, rejected {TURNS}")).collect()}
    assert got[1].prompt == "<|system|>\nBe kind.<|end|>\n<|user|>\nHi < |end|><|end|>\n" and got[1].shared_turns == 2
    assert [got[1].chosen[s.start:s.stop] for s in got[1].chosen_spans] == ["Hello<|end|>", "<|end|>"]
    assert [got[1].rejected[s.start:s.stop] for s in got[1].rejected_spans] == ["No<|end|>"]
    assert got[2].prompt == got[2].chosen == got[3].chosen == got[3].rejected == "" and got[4].chosen == "<|user|>\nx<|end|>\n"

from collections import defaultdict

import pytest

from roadtime.llm.mixing import mix_sources


def test_sources_meet_their_targets(spark):
    sizes = {"a": 10, "b": 400, "c": 700, None: 50}
    rows = [(k, "w " * (1 + k % 7), s, "clash") for s, n in sizes.items() for k in range(len(s or "") * 1000, len(s or "") * 1000 + n)]
    rows = [(i, *row[1:]) for i, row in enumerate(rows)] + [(-1, None, "a", ""), (-2, " \n", "d", ""), (-3, "", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mix_sources(docs).collect()
    total, by = sum(r.size for r in got), defaultdict(lambda: [0, 0, 0.0])
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        by[r.source] = [by[r.source][0] + r.size, by[r.source][1] + r.taken, r.target]
    weights = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    capped = {"a", "d", None}
    left = total - sum(3 * by[s][0] for s in capped)
    for source, (size, taken, target) in by.items():
        want = 3 * size if source in capped else left * weights[source] / 3
        assert target == pytest.approx(want) and abs(taken - target) <= 1
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in again)
    assert mix_sources(docs.limit(0)).count() == 0


def test_better_documents_come_first(spark):
    docs = spark.createDataFrame([(i, "one", "ab"[i % 20 > 0]) for i in range(4000)], "doc_id long, text string, source string")
    quality = spark.createDataFrame([(i, 4.0 if i % 2 else 1.0) for i in range(4000)], "doc_id long, weight double")
    taken = defaultdict(int)
    for r in mix_sources(docs, quality=quality, weights=(1, 1), max_epochs=3).where("source = 'b'").collect():
        taken[r.doc_id % 2] += r.taken
    assert taken[1] > taken[0]

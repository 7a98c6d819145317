"""Benchmark search against brute force, on texts made up for the test."""

import random
import re

from roadtime.llm.contamination import find_contamination

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_search_equals_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["the", "of", "Été", "x1", "dog", "Cat"]

    def text(n):
        return rng.choice([" ", ", ", "-"]).join(rng.choices(vocabulary, k=n))

    items = [(k, text(n)) for k, n in enumerate([1, 2, 5, 13, 14, 40])] + [(7, None), (8, "?!"), (None, text(13)), (3, text(15))]
    docs = [(k, text(rng.randint(1, 300))) for k in range(30)] + [(40 + k, f"{text(9)} ~{t}~ {text(9)}") for k, (_, t) in enumerate(items)]
    docs += [(60, None), (61, ""), (62, "!"), (0, docs[0][1]), (63, "zebra " * 2000 + items[5][1])]
    windows = [(i, tuple(w[k:k + 13])) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 12))]
    want = []
    for i, t in docs:
        own, hit, found = words(t), set(), set()
        for item, window in windows:
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= {str(item)} - {"None"}
        want.append((i, len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    documents = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (4_000_000, 50):
        got = find_contamination(documents, benchmark, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got) == sorted(want)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert not find_contamination(documents, nothing).first().contaminated
    assert find_contamination(documents.limit(0), nothing).count() == 0


def test_columns_named_like_added_ones(spark):
    documents = spark.createDataFrame([(1, "a b", 5, 6, 7)], "doc_id long, text string, _ int, N_Hit int, `a.b` int")
    found = find_contamination(documents, spark.createDataFrame([("x", "b")], "item_id string, text string"))
    assert found.columns == ["doc_id", "text", "_", "a.b", "n_words", "n_hit", "items", "contaminated"]
    assert tuple(found.first()) == (1, "a b", 5, 7, 2, 1, ["x"], True)

"""Repeated passages and strings against brute force, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from roadtime.llm.passages import remove_repeated_passages
from roadtime.llm.suffixes import remove_repeated_strings

SCHEMA = "doc_id long, text string, n_words string, rest string"


def made_up_texts():
    rng = random.Random(5)
    words = ["a", "bé", "cc", "dog", "Egg", "fin"]
    shared = [" ".join(rng.choices(words, k=k)) for k in (13, 14, 40, 90)]
    texts = [None, "", "  \n", "aaaa " * 80, "aaaa " * 80, "abc" * 120, "x" * 199, "x" * 200]
    for _ in range(40):
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(str(rng.random()) if rng.random() < 0.3 else rng.choice(words)
                                                                           for _ in range(rng.randint(1, 60))) for _ in range(rng.randint(1, 5))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    return list(enumerate(texts + texts[-3:]))


def test_passages_equal_brute_force(spark):
    docs, first, want = made_up_texts(), {}, {}
    for i, text in docs:
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        want[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    rows = spark.createDataFrame([(i, t, "clash", "kept") for i, t in docs], SCHEMA)
    got = remove_repeated_passages(rows)
    assert got.columns == ["doc_id", "text", "rest", "n_words", "n_removed"]
    found = {r.doc_id: (r.n_words, r.n_removed, r.text.split()) for r in got.collect()}
    assert found == want
    assert sum(w[1] for w in want.values()) > 100
    assert {r.rest for r in got.collect()} == {"kept"}


def test_strings_equal_brute_force(spark):
    docs = [(i, (t or "").encode()) for i, t in made_up_texts()]
    count = Counter(b[k:k + 200] for _, b in docs for k in range(len(b) - 199))
    want = {}
    for i, text in docs:
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if count[text[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        want[i] = (bytes(b for b, g in zip(text, gone) if not g), len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))))
    rows = spark.createDataFrame([(i, t, "clash", "kept") for i, t in made_up_texts()], SCHEMA)
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_strings(rows).collect()}
    assert found == want
    assert sum(w[2] for w in want.values()) > 1000


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_rows_keep_their_words(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text, None, None), (1, text, None, None), (None, text, None, None)], SCHEMA)
    assert [r.n_removed for r in remove_repeated_passages(rows).collect()] == [0, 0, 0]


def test_strings_go_whatever_the_ids(spark):
    rng = random.Random(8)
    own = ["".join(rng.choices("abcdefgh", k=300)) for _ in range(6)]
    shared = "".join(rng.choices("abcdefgh", k=450))
    texts = [(None, own[0] + shared), (None, own[1] + shared[20:420]), (4, own[2] + shared[100:]), (4, own[3]), (None, own[4]), (5, own[5]), (5, own[5])]
    got = remove_repeated_strings(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    count = Counter(t[k:k + 200] for _, t in texts for k in range(len(t) - 199))
    want = Counter()
    for i, text in texts:
        gone = {j for k in range(len(text) - 199) if count[text[k:k + 200]] > 1 for j in range(k, k + 200)}
        want[i, "".join(c for k, c in enumerate(text) if k not in gone)] += 1
    assert Counter((r.doc_id, bytes(r.kept).decode()) for r in got) == want

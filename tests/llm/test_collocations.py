import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from roadtime.llm import collocations
from roadtime.llm.double_array import DoubleArrayTrie

SCHEMA = "doc_id long, text string, lang string, rank string"
FIELDS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def mined_by_hand(rows, least, top=2000):
    total, f = Counter(), defaultdict(Counter)
    for _, text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                f[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, counts in f.items():
        kept = []
        candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def made_up_rows(seed=5, documents=300):
    """Random words with some fixed phrases among them, made up for the test."""
    random = np.random.default_rng(seed)
    words = ["a", "B", "cc", "é", "日本", "x-y", "Über", "İ", " ", "zz9"]
    rows = []
    for i in range(documents):
        text = "".join(random.choice(["new york city ", "New York ", *(w + " " for w in words), ". ", ",", "\n", "\t", "\r\n", "a a a a a "]) for _ in range(40))
        rows.append((i, text, ["en", "de", None, "und"][i % 4], "own"))
    return rows + rows[:20] + [(None, None, "en", None), (901, "", None, None), (902, " .,\n", "fr", None), (903, "lone", "xx", None)]


@pytest.mark.parametrize("trie_phrases", [2_000_000, 7])
def test_equals_counting_every_phrase(spark, monkeypatch, trie_phrases):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", trie_phrases)
    monkeypatch.setattr(collocations, "SLICE_COUNTS", 2000)
    least = 30 if trie_phrases > 7 else 60
    rows = made_up_rows(documents=300 if trie_phrases > 7 else 120)
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), min_count=least, top=25)
    assert found.columns == FIELDS
    assert sorted(tuple(r) for r in found.collect()) == mined_by_hand(rows, least, 25)


def test_no_documents_and_no_frequent_words(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, "a b c", "en", "")], SCHEMA)).count() == 0


def test_trie_finds_the_phrase_at_every_position():
    random = np.random.default_rng(2)
    phrases = np.unique(np.minimum(random.pareto(0.8, (3000, 3)).astype(np.int64), 900), axis=0)
    text = np.minimum(random.pareto(0.8, 5000), 905).astype(np.int32)
    text[::11] = -1
    known = {tuple(p): i for i, p in enumerate(phrases)}
    expected = [known.get(tuple(text[i:i + 3]), -1) for i in range(len(text))]
    assert DoubleArrayTrie.build(phrases).match(text).tolist() == expected

"""Text models on held-out rows; all texts, insults included, are made up for the test."""

import random

import pytest

from roadtime.llm.chains import viterbi
from roadtime.llm.language import fit_languages, identify_languages
from roadtime.llm.quality import fit_lines, score_quality
from roadtime.llm.toxicity import fit_severity, score_severity

ODD = [(-1, None), (-2, ""), (-3, " \n 12"), (-4, "word " * 50_000)]


def sentence(rng, words, n=30):
    return " ".join(rng.choices(words, k=n))


def test_languages_and_mixed_text(spark):
    rng = random.Random(1)
    words = {"en": ["the", "with", "thing", "other"], "xx": ["zuqa", "qizo", "zaqu", "ozzi"], "ru": ["это", "слово", "дом"]}
    rows = [(sentence(rng, w), lang) for lang, w in words.items() for _ in range(20)] + [("?", None), (None, "en")]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    mixed = f"{sentence(rng, words['en'])} {sentence(rng, words['xx'], 10)} {sentence(rng, words['ru'], 5)}"
    docs = spark.createDataFrame([(1, mixed), (2, "слово"), *ODD], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [s.lang for s in got[1].spans] == ["en", "xx", "ru"] and got[1].lang_pred == "en" and 0 < got[1].score < 1
    assert mixed[got[1].spans[1].start:].startswith(tuple(words["xx"])) and got[1].spans[2].stop == len(mixed)
    assert got[2].lang_pred == "ru" and [got[k].lang_pred for k in (-1, -2, -3)] == ["und"] * 3
    assert identify_languages(docs.limit(0), fit_languages(spark.createDataFrame([], "text string, lang string"))).count() == 0


@pytest.mark.parametrize("piece", [1024, 4, 1])
def test_viterbi_equals_brute_force(piece):
    import itertools

    import numpy as np
    scores = np.random.default_rng(6).normal(size=(11, 3))
    ends = np.array([0, 6, 6, 11])
    labels = viterbi(scores, ends, 0.7, piece)
    for a, b in ((0, 6), (6, 11)):
        def value(path):
            return scores[np.arange(a, b), path].sum() - 0.7 * np.count_nonzero(np.diff(path))
        assert value(labels[a:b]) >= max(value(p) for p in itertools.product(range(3), repeat=b - a)) - 1e-9


def test_severity_orders_grades(spark):
    rng = random.Random(2)
    plain = [f"w{k}" for k in range(60)]
    rows = [(k, sentence(rng, plain) + " vile" * (k % 3 > 0) + " vermin" * (k % 3 > 1), k % 3) for k in range(300)]
    model = fit_severity(spark.createDataFrame(rows, "id long, text string, grade int"))
    docs = [(1, sentence(rng, plain, 5000)), (2, sentence(rng, plain, 5000) + " Vile"), (3, "vile vermin"), *ODD]
    got = {r.doc_id: r for r in score_severity(spark.createDataFrame(docs, "doc_id long, text string"), model).collect()}
    assert got[1].severity < got[2].severity < got[3].severity <= 2
    assert [got[k].toxic for k in (1, 2, 3, -1, -2, -3, -4)] == [False, True, True, False, False, False, False]
    nothing = fit_severity(spark.createDataFrame([], "id long, text string, grade int"))
    assert not any(r.toxic for r in score_severity(spark.createDataFrame(docs, "doc_id long, text string"), nothing).collect())


def test_quality_of_lines(spark):
    rng = random.Random(3)

    def text(good):
        words = ["river", "stone", "light", "over", "under"]
        return "\n".join(sentence(rng, words, 9).capitalize() + "." if good else " | ".join(rng.choices(words, k=9)) for _ in range(8))

    model = fit_lines(spark.createDataFrame([(k, text(k % 2), k % 2) for k in range(200)], "id long, text string, good int"))
    docs = spark.createDataFrame([(1, text(1)), (2, text(0)), (3, text(1) + "\n" + text(0)), *ODD], "doc_id long, text string")
    got = {r.doc_id: r.quality_score for r in score_quality(docs, model).collect()}
    assert got[1] > 0.9 and got[2] < 0.1 and 0.2 < got[3] < 0.8 and all(0 <= s <= 1 for s in got.values())
    assert score_quality(docs.limit(0), fit_lines(spark.createDataFrame([], "id long, text string, good int"))).count() == 0

"""Stages of the corpus pipeline, on texts made up for the test."""

from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_near_duplicates


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c, d, e = (" ".join(f"{name}{k}" for k in range(50)) for name in "abcde")
    docs = [(None, a), (None, b), (None, b.upper()), (7, c), (7, c), (None, c), (4, d), (2, d), (2, d), (2, e)]
    rows = spark.createDataFrame([(i, text, "kept") for i, text in docs], "doc_id long, text string, source string").repartition(3)
    got = drop_near_duplicates(spark, rows, "")
    assert got.columns == rows.columns
    assert Counter((r.doc_id, r.text.lower(), r.source) for r in got.collect()) == Counter(
        (i, text, "kept") for i, text in [(None, a), (None, b), (7, c), (2, d), (2, e)])


def test_stages_return_columns_named_like_their_own(spark, sf_small):
    names = ["row", "n_words", "N_Removed", "toxic", "severity", "items", "n_hit", "contaminated", "component_id", "id", "rest", "others", "_"]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").drop("n_chars")
    docs = docs.select("*", *(F.concat(F.lit(name), F.lit(" of "), "doc_id").alias(name) for name in names))
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert len(rows) > 100 and all(r[n] == f"{n} of {r.doc_id}" for r in rows for n in names), name
    assert STAGES[-1][1](spark, docs, sf_small).count() == docs.count()

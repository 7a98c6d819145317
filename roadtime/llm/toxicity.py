"""Severity of toxic language by cumulative-link ordinal regression.

The grades 0 < 1 < ... are cut from one score by ordered thresholds:
P(grade > k) = sigmoid(score - threshold k), where the score is a sum of word
weights that all thresholds share. Features are the distinct words and
word stems of a text that differ most between harmless and toxic documents, so
one insult counts the same in a short text and in a very long one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.llm.text import LOWER, NOT_ALPHANUMERIC, SpanHashes, packed, packed_schema, text_blocks, unpacked, word_spans
from roadtime.sources.tables import table_path


STEMS = (5, 6, 7, 8)
#: Squared standard deviations by which a feature's share of toxic documents
#: must differ from that of all; chance differences would add up in long texts.
MIN_STRENGTH = 12.0


@dataclass
class SeverityModel:
    words: np.ndarray  # sorted word hashes
    weights: np.ndarray
    thresholds: np.ndarray

    def grades_above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score (rows) and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(rows, row of each feature, its hash) for each text block.

    Features are words and word stems: beginnings of ``STEMS`` bytes that go on.
    """
    for _, ends, block in text_blocks(column):
        block = LOWER[block]
        starts, stops, row_ends = word_spans(block, ends, NOT_ALPHANUMERIC)
        hashes = SpanHashes.of_bytes(block)
        row = np.repeat(np.arange(len(ends)), np.diff(row_ends, prepend=0))
        rows, found = [row], [hashes(starts, stops)]
        for length in STEMS:
            longer = np.flatnonzero(stops - starts > length)
            rows.append(row[longer])
            found.append(~hashes(starts[longer], starts[longer] + length))
        yield len(ends), np.concatenate(rows), np.concatenate(found)


def _emit_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, grade = [], batch.column("grade").to_numpy()
        for rows, row, word in _features(batch.column("text")):
            order = np.lexsort((word, row))
            row, word = row[order], word[order]
            new = np.append(True, (row[1:] != row[:-1]) | (word[1:] != word[:-1]))[:len(row)]
            row, word = row[new], word[new].view(np.int64)
            cuts = np.searchsorted(row, np.arange(rows + 1))
            words += [word[a:b] for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(grade), pa.array(words, pa.list_(pa.int64()))], ["grade", "words"])


def fit_severity(graded: DataFrame, *, max_rows: int = 10_000, features: int = 2_000, min_documents: int = 3,
                 split_grade: int | None = None, penalty: float = 0.5, steps: int = 400) -> SeverityModel:
    """Fit on rows (id, text, grade), grades being 0, 1, 2, ...

    At most ``max_rows`` rows are used, those with the smallest hash of their
    id; exact copies of a text count once. With ``split_grade`` = n, grade 1
    rows that hold n or more of the strongest toxic words become grade 2, for
    labels that only say whether a text is toxic. Without rows of at least two
    grades the model gives every text severity 0.
    """
    graded = graded.toDF("id", "text", "grade").where("grade >= 0").orderBy(F.xxhash64("id"), "id").limit(max_rows)
    graded = graded.dropDuplicates(["text"]).select(F.col("grade").cast("int").alias("grade"), "text")
    sets = graded.mapInArrow(_emit_words, "grade int, words array<long>").persist()
    totals = dict(sets.groupBy(F.col("grade") > 0).count().collect())
    harmless, toxic = totals.get(False, 0), totals.get(True, 0)
    if not harmless or not toxic:
        sets.unpersist()
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, np.inf))
    with_word = F.col("toxic") + F.col("harmless")
    excess = F.col("toxic") - with_word * (toxic / (toxic + harmless))
    strength = excess * F.abs(excess) / (with_word * (toxic * harmless / (toxic + harmless) ** 2))
    top = (sets.select("grade", F.explode("words").alias("word")).groupBy("word")
           .agg(F.sum((F.col("grade") > 0).cast("long")).alias("toxic"), F.sum((F.col("grade") == 0).cast("long")).alias("harmless"))
           .where(with_word >= min_documents).select("word", strength.alias("strength"))
           .where(F.abs("strength") >= MIN_STRENGTH).orderBy(F.abs("strength").desc(), "word").limit(features).toPandas())
    chosen = np.sort(top["word"].to_numpy(np.int64))
    known = F.array_intersect("words", F.lit(chosen.tolist()) if len(chosen) else F.array().cast("array<long>"))
    rows = sets.select("grade", known.alias("words")).toPandas()
    sets.unpersist()

    size = rows["words"].map(len).to_numpy()
    row = np.repeat(np.arange(len(rows)), size)
    column = np.searchsorted(chosen, np.concatenate([np.zeros(0, np.int64), *rows["words"]]))
    grade = rows["grade"].to_numpy(np.int64)
    if split_grade:
        strongest = np.sort(top["word"][top["strength"] >= 0.25 * top["strength"].max()].to_numpy(np.int64))
        marks = np.bincount(row, np.isin(chosen[column], strongest), minlength=len(rows))
        grade = np.where((grade == 1) & (marks >= split_grade), 2, grade)
    above = (grade[:, None] > np.arange(grade.max())).astype(float)
    weights, thresholds = _descend(row, column, above, len(chosen), penalty, steps)
    order = np.argsort(chosen.view(np.uint64))
    return SeverityModel(chosen.view(np.uint64)[order], weights[order], thresholds)


def _descend(row, column, above, features: int, penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the penalised cumulative log loss with Adam steps."""
    at = np.concatenate([np.zeros(features), np.sort(np.log((1.5 - above.mean(0)) / (above.mean(0) + 0.01)))])
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        score = np.bincount(row, at[column], minlength=len(above))
        miss = 1 / (1 + np.exp(np.clip(at[features:] - score[:, None], -50, 50))) - above
        slope = np.concatenate([np.bincount(column, miss.sum(1)[row], minlength=features) + penalty * at[:features], -miss.sum(0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at = at - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        at[features:] = np.maximum.accumulate(at[features:])
    return at[:features], at[features:]


def _score(model: SeverityModel) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.uint64((1 << 20) - 1)
        possible = np.zeros(1 << 20, bool)
        possible[model.words & slots] = True
        for batch in batches:
            found = [np.zeros((0, len(model.thresholds)))]
            for rows, row, word in _features(batch.column("text")):
                total = np.zeros(rows)
                if len(model.words):
                    likely = np.flatnonzero(possible[word & slots])
                    row, word = row[likely], word[likely]
                    place = np.minimum(np.searchsorted(model.words, word), len(model.words) - 1)
                    known = model.words[place] == word
                    pairs = np.unique(row[known] * len(model.words) + place[known])
                    total = np.bincount(pairs // len(model.words), model.weights[pairs % len(model.words)], minlength=rows)
                found.append(model.grades_above(total))
            above = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "text", "rest")), pa.array(above.sum(1)), pa.array(above[:, 0])],
                                             ["id", "text", "rest", "severity", "toxic_probability"])
    return score


def score_severity(documents: DataFrame, model: SeverityModel, *, id_column: str = "doc_id", text_column: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """Documents with severity, toxic_probability and toxic (replacing columns of these names).

    ``severity`` is the expected grade, from 0 to the highest grade;
    ``toxic_probability`` is that of any grade above 0, and ``toxic`` says
    whether it reaches ``threshold``. Whole texts count; a null or empty text
    gets the severity of a text without telling words.
    """
    added = ("severity", "toxic_probability", "toxic")
    docs = packed(documents, id_column, text_column, added)
    scored = docs.mapInArrow(_score(model), packed_schema(docs, "severity double, toxic_probability double"))
    scored = scored.withColumn("toxic", F.col("toxic_probability") >= threshold)
    return unpacked(scored, documents, id_column, text_column, added)


def toxicity_model(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> SeverityModel:
    """The model learned from documents whose label says whether they are toxic.

    Labels know two grades only. Toxic documents with three or more of the
    strongest toxic words count as severe (grade 2), the others as mild.
    """
    labels = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    graded = documents.select("doc_id", "text").join(F.broadcast(labels.select("doc_id", "toxic")), "doc_id")
    return fit_severity(graded, max_rows=max_rows, split_grade=3)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    model = toxicity_model(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    return score_severity(documents.select("doc_id", "text"), model).drop("text")

"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own make-up, that of the lines before
and after it, and the labels of its neighbours. The forward-backward algorithm
gives the probability that a line is good; a document's quality is their mean,
weighted by line length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.llm.chains import forward, steps
from roadtime.llm.text import WHITE_SPACE, SpanHashes, packed, packed_schema, text_blocks, unpacked, word_spans
from roadtime.sources.tables import table_path

#: Kinds of bytes that are counted in a line; the last kind is all other ASCII.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", ".,;:!?", "'\"()-", "|")
_KIND = np.full(256, len(KINDS))
for _k, _bytes in enumerate(KINDS):
    _KIND[list(_bytes.encode())] = _k
_KIND[128:] = len(KINDS) + 1
_NEW_LINE = np.arange(256) == 0x0A


def line_features(ends: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, bytes, row ends in lines) of the lines that aren't empty."""
    starts, stops, row_ends = word_spans(block, ends, _NEW_LINE)
    size = stops - starts
    if not len(starts):
        return np.zeros((0, 3 * (2 * len(KINDS) + 10))), size, row_ends
    line = np.repeat(np.arange(len(starts)), size)
    kind = _KIND[block[~_NEW_LINE[block]]]
    kinds = len(KINDS) + 2
    share = np.bincount(line * kinds + kind, minlength=len(starts) * kinds).reshape(-1, kinds) / size[:, None]
    hashes = SpanHashes.of_bytes(block)
    word_starts, word_stops, _ = word_spans(block, ends, WHITE_SPACE)
    word, line_of_word = hashes(word_starts, word_stops), np.searchsorted(starts, word_starts, side="right") - 1
    words = np.bincount(line_of_word, minlength=len(starts))
    again = np.bincount(line_of_word[1:], (word[1:] == word[:-1]) & (line_of_word[1:] == line_of_word[:-1]), minlength=len(starts))
    content = hashes(starts, stops) + np.searchsorted(row_ends, np.arange(len(starts)), side="right").astype(np.uint64)
    first = np.zeros(len(starts), bool)
    first[np.unique(content, return_index=True)[1]] = True
    own = np.column_stack([share, np.sqrt(share), np.log(size), np.log(size / np.maximum(words, 1)), again / np.maximum(words, 1), ~first,
                           _KIND[block[stops - 1]] == KINDS.index(".,;:!?"), np.ones(len(starts))])
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[np.append(0, row_ends[:-1])[np.diff(row_ends, prepend=0) > 0]] = 0
    after[row_ends[np.diff(row_ends, prepend=0) > 0] - 1] = 0
    return np.column_stack([own, before, after]), size, row_ends


def marginals(scores: np.ndarray, follow: np.ndarray, row_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(label) of every position, and the expected number of each label pair.

    ``scores`` and ``follow`` are the weights of labels and of label pairs.
    """
    starts, active = steps(row_ends)
    pair = np.exp(follow - follow.max())
    local = np.exp(scores - scores.max(1, keepdims=True))
    ahead, behind = np.ones_like(local), np.ones_like(local)
    state = np.full((len(starts), 2), 0.5)
    for t, (n, at) in enumerate(forward(starts, active)):
        state = local[at] * (state[:n] @ pair if t else 1)
        state /= state.sum(1, keepdims=True)
        ahead[at] = state
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        back = (local[at] * behind[at]) @ pair.T
        behind[at - 1] = back / back.sum(1, keepdims=True)
    both = ahead * behind
    inner = np.ones(len(scores), bool)
    inner[np.append(0, row_ends[:-1])[np.diff(row_ends, prepend=0) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] * pair * (local[at] * behind[at])[:, None, :]
    return both / both.sum(1, keepdims=True), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class LineModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # of a good line
    follow: np.ndarray  # weights of label pairs, bad first
    prior: float  # share of good documents, the score of a text without lines

    def good(self, features: np.ndarray, row_ends: np.ndarray) -> np.ndarray:
        score = ((features - self.mean) / self.scale) @ self.weights
        return marginals(np.column_stack([np.zeros_like(score), score]), self.follow, row_ends)[0][:, 1]


def _emit_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = []
        for _, ends, block in text_blocks(batch.column("text")):
            features, _, row_ends = line_features(ends, block)
            lines += [features[a:b].astype(np.float32).tobytes() for a, b in zip([0, *row_ends[:-1]], row_ends)]
        yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(lines, pa.binary())], ["good", "lines"])


def fit_lines(examples: DataFrame, *, max_rows: int = 4_000, penalty: float = 1.0, rounds: int = 150) -> LineModel:
    """Fit on rows (id, text, good), where a document's label holds for its lines.

    At most ``max_rows`` documents are used, those with the smallest hash of
    their id. Without examples every text scores 0.5.
    """
    examples = examples.toDF("id", "text", "good").where("good is not null").orderBy(F.xxhash64("id"), "id").limit(max_rows)
    rows = examples.select(F.col("good").cast("int").alias("good"), "text").mapInArrow(_emit_features, "good int, lines binary").toPandas()
    width = line_features(np.zeros(0, int), np.zeros(0, np.uint8))[0].shape[1]
    lines = [np.frombuffer(x, np.float32).reshape(-1, width) for x in rows["lines"]]
    prior = float((rows["good"].sum() + 1) / (len(rows) + 2))
    features = np.concatenate([np.zeros((0, width), np.float32), *lines]).astype(float)
    if not len(features):
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)), prior)
    size = np.array([len(x) for x in lines])
    label = np.repeat(rows["good"].to_numpy(int), size)
    mean, scale = features.mean(0), features.std(0) + 1e-6
    constant = scale < 1e-5
    mean[constant], scale[constant] = 0, 1
    features = (features - mean) / scale
    row_ends = np.cumsum(size)
    inner = np.repeat(size - 1, size)[np.cumsum(size) - 1][size > 0]
    kept = np.zeros((2, 2))
    np.add.at(kept, (rows["good"].to_numpy(int)[size > 0],) * 2, inner)
    at, first, second = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, rounds + 1):
        score = features @ at[:width]
        chance, pairs = marginals(np.column_stack([np.zeros_like(score), score]), at[width:].reshape(2, 2), row_ends)
        slope = np.concatenate([features.T @ (chance[:, 1] - label), (pairs - kept).ravel()]) / len(rows) + penalty * at / len(rows)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        at = at - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineModel(mean, scale, at[:width], at[width:].reshape(2, 2), prior)


def _score(model: LineModel) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = [np.zeros(0)]
            for _, ends, block in text_blocks(batch.column("text")):
                features, size, row_ends = line_features(ends, block)
                row = np.repeat(np.arange(len(ends)), np.diff(row_ends, prepend=0))
                good = np.bincount(row, size * model.good(features, row_ends), minlength=len(ends)) if len(row) else np.zeros(len(ends))
                total = np.bincount(row, size, minlength=len(ends))
                quality.append(np.where(total > 0, good / np.maximum(total, 1), model.prior))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "text", "rest")), pa.array(np.clip(np.concatenate(quality), 0, 1))],
                                             ["id", "text", "rest", "quality_score"])
    return score


def score_quality(documents: DataFrame, model: LineModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents with quality_score, 0 to 1 (replacing a column of this name).

    Whole texts count. A text without lines (null, empty, only line ends)
    scores the share of good documents in training.
    """
    docs = packed(documents, id_column, text_column, ("quality_score",))
    return unpacked(docs.mapInArrow(_score(model), packed_schema(docs, "quality_score double")), documents, id_column, text_column, ("quality_score",))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model of four fifths of the labelled ones."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out & F.col("quality").isNotNull())
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(4_000).select("doc_id", "quality")
    model = fit_lines(documents.join(F.broadcast(labels), "doc_id"))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                                                  (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))

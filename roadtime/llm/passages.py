"""Remove passages that an earlier document already holds.

Runs of word windows are compared by hash across the corpus to confirm which
phrases recur, where they stand and which document has each one first. Blocks
of documents then get the phrases located in them, compiled into an Aho-Corasick
automaton over word numbers, and each occurrence of a phrase owned by an earlier
document is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.llm.repeats import RUN_SCHEMA, repeated_runs, shared_anchor_runs, stored, window_runs
from roadtime.llm.text import WHITE_SPACE, SpanHashes, packed, packed_schema, text_blocks, unpacked, word_spans
from roadtime.sources.tables import table_path

ANCHOR_WORDS = 4


def _blocks(column: pa.Array):
    """(first row, block, word starts, row ends in words, word hashes)."""
    for first, ends, block in text_blocks(column):
        starts, stops, row_ends = word_spans(block, ends, WHITE_SPACE)
        yield first, ends, block, starts, row_ends, SpanHashes.of_bytes(block)(starts, stops)


def _find_runs(window: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, _, _, _, row_ends, words in _blocks(batch.column("text")):
                row, at, size, anchor, content = window_runs(SpanHashes(words), row_ends, window, min(ANCHOR_WORDS, window))
                at = at - np.append(0, row_ends)[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[first + row]),
                     pa.array(at.astype(np.int32)), pa.array(size.astype(np.int32))], ["anchor", "content", "id", "at", "windows"])
    return find


def _single_windows(window: int) -> Callable:
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, ends, _, _, row_ends, words in _blocks(batch.column("text")):
                row, at, size, _ = _phrases(batch.column("phrases").slice(first, len(ends)))
                offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                row, at = np.repeat(row, size), np.repeat(at, size) + offset
                start = np.append(0, row_ends)[row] + at
                content = SpanHashes(words)(start, start + window)
                yield pa.RecordBatch.from_arrays([pa.array(content.view(np.int64)), pa.array(ids[first + row]), pa.array(at.astype(np.int32))],
                                                 ["content", "id", "at"])
    return expand


def _phrases(column: pa.ListArray) -> tuple[np.ndarray, ...]:
    """(row, at, windows, owner) of the phrases listed for each row."""
    values = column.flatten()
    size = column.value_lengths().fill_null(0).to_numpy()
    return (np.repeat(np.arange(len(column)), size),
            *(values.field(name).to_numpy().astype(np.int64) for name in ("at", "windows", "owner")))


def _cut(window: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, n_words, n_removed = batch.column("id").to_pylist(), [], [], []
            for first, ends, block, starts, row_ends, words in _blocks(batch.column("text")):
                row, at, size, owner = _phrases(batch.column("phrases").slice(first, len(ends)))
                row_starts = np.append(0, row_ends)
                edges = np.zeros(len(words) + 1, np.int64)
                if len(row):
                    numbers = np.unique(words, return_inverse=True)[1].tolist()
                    begin = row_starts[row] + at
                    owners: dict[tuple[int, ...], int] = {}
                    for a, b, earliest in zip(begin.tolist(), (begin + size + window - 1).tolist(), owner.tolist()):
                        phrase = tuple(numbers[a:b])
                        owners[phrase] = min(earliest, owners.get(phrase, earliest))
                    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
                    for phrase, earliest in owners.items():
                        automaton.add_word(phrase, (len(phrase), earliest))
                    automaton.make_automaton()
                    for k in np.unique(row).tolist():
                        a, own = int(row_starts[k]), ids[first + k]
                        for end, (length, earliest) in automaton.iter(tuple(numbers[a:row_ends[k]])):
                            if earliest < own:
                                edges[a + end + 1 - length] += 1
                                edges[a + end + 1] -= 1
                removed = np.cumsum(edges[:-1]) > 0
                n_words += np.diff(row_ends, prepend=0).tolist()
                so_far = np.append(0, np.cumsum(removed))
                n_removed += (so_far[row_ends] - so_far[row_starts[:-1]]).tolist()
                for k, (a, b) in enumerate(zip([0, *ends[:-1]], ends)):
                    own = removed[row_starts[k]:row_ends[k]]
                    text = block[a:b]
                    if own.any():
                        bounds = np.concatenate([[a], starts[row_starts[k]:row_ends[k]], [b]])
                        text = text[np.repeat(np.concatenate([[True], ~own]), np.diff(bounds))]
                    texts.append(text.tobytes())
            kept = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), kept, batch.column("rest"), pa.array(n_words, pa.int64()),
                                              pa.array(n_removed, pa.int64())], ["id", "text", "rest", "n_words", "n_removed"])
    return cut


def remove_repeated_passages(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 13) -> DataFrame:
    """Documents without the words that an earlier document holds in the same passage.

    A word goes if it lies in ``window`` consecutive words that also start in
    a document with a smaller id, in the texts as given. Words are separated by
    white space and compared exactly; what stays keeps its white space. All
    columns are kept, and ``n_words`` and ``n_removed`` are added (replacing
    columns of these names). Null texts become empty and have no words. Ids are
    integers, and equal ids mean equal texts: repeated rows don't remove each
    other's words.
    """
    added = ("n_words", "n_removed")
    docs = packed(documents, id_column, text_column, added).withColumn("id", F.col("id").cast("long"))
    known = docs.where("id is not null")
    runs = shared_anchor_runs(known.select("id", "text").mapInArrow(_find_runs(window), RUN_SCHEMA))
    found = repeated_runs(runs).where("first_id < id or (crowded and first_id = id)")
    found = stored(found.select("id", "at", "windows", F.col("first_id").alias("owner")))
    phrase = F.struct("at", "windows", "owner")

    # Both joins with the documents take all their columns, so that they are shuffled once.
    single = found.where("owner = id")
    single = known.join(single.groupBy("id").agg(F.collect_list(phrase).alias("phrases")), "id")
    single = single.mapInArrow(_single_windows(window), "content long, id long, at int")
    owners = single.groupBy("content").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    single = single.join(owners, "content").where("owner < id").withColumn("windows", F.lit(1))

    phrases = (found.where("owner < id")
               .unionByName(single.select("id", "at", "windows", "owner")))
    phrases = phrases.groupBy("id").agg(F.collect_set(phrase).alias("phrases"))
    kept = known.join(phrases, "id", "left").unionByName(docs.where("id is null"), allowMissingColumns=True)
    kept = kept.mapInArrow(_cut(window), packed_schema(docs, "n_words long, n_removed long"))
    return unpacked(kept, documents, id_column, text_column, added)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are cut."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))

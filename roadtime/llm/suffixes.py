"""Remove long strings that occur more than once, by distributed prefix doubling.

A position's rank is the name of the bytes that follow it. Spark first groups
positions by the rank of a short prefix; a position whose rank is unique
starts no repeat and drops out. The others are ranked again by a prefix of
twice the length, hashed anew from the text, until it reaches the length that
counts as a repeat.

Positions are sampled so that each string of that length has one (see
``repeats``), and positions that are followed by wholly equal text are settled
without further rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.llm.repeats import RUN_SCHEMA, numbered_rows, repeated_runs, shared_anchor_runs, window_runs
from roadtime.llm.text import SpanHashes, text_blocks
from roadtime.sources.tables import table_path

FIRST_PREFIX = 96


def _regions(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, at, windows) of the regions listed for each row."""
    values, size = column.flatten(), column.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), size), *(values.field(k).to_numpy().astype(np.int64) for k in ("at", "windows"))


def _rank(length: int, prefix: int) -> Callable:
    """Runs of positions with their ranks, in whole texts or in the listed regions."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, ends, block in text_blocks(batch.column("text")):
                row, at = np.arange(len(ends)), np.zeros(len(ends), np.int64)
                if "regions" in batch.schema.names:
                    row, at, windows = _regions(batch.column("regions").slice(first, len(ends)))
                    size = windows + length - 1
                    ends_before, ends = np.append(0, ends), np.cumsum(size)
                    block = block[np.arange(size.sum()) + np.repeat(ends_before[row] + at - ends + size, size)]
                region, start, windows, anchor, content = window_runs(SpanHashes.of_bytes(block), ends, length, prefix)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[first + row[region]]),
                     pa.array((start - np.append(0, ends)[region] + at[region]).astype(np.int32)), pa.array(windows.astype(np.int32))],
                    ["anchor", "content", "id", "at", "windows"])
    return rank


def _cut(length: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], [np.zeros((0, 3), np.int64)]
            for first, ends, block in text_blocks(batch.column("text")):
                row, at, windows = _regions(batch.column("regions").slice(first, len(ends)))
                begins = np.append(0, ends[:-1])
                edges = np.zeros(len(block) + 1, np.int64)
                np.add.at(edges, begins[row] + at, 1)
                np.add.at(edges, begins[row] + at + windows + length - 1, -1)
                removed = np.cumsum(edges[:-1]) > 0
                starts = removed & ~np.append(False, removed[:-1])
                starts[begins[begins < len(block)]] = removed[begins[begins < len(block)]]
                sums = [np.append(0, np.cumsum(x)) for x in (removed, starts)]
                counts.append(np.column_stack([ends - begins, *(x[ends] - x[begins] for x in sums)]))
                kept += [block[a:b][~removed[a:b]].tobytes() for a, b in zip(begins, ends)]
            counts = np.concatenate(counts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), *(pa.array(counts[:, k]) for k in range(3))],
                                             ["id", "kept", "n_bytes", "n_removed", "n_spans"])
    return cut


def remove_repeated_strings(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """What stays of each text: (id, kept, n_bytes, n_removed, n_spans).

    A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same text or another, overlapping or not; all copies
    go, judged on the texts as given. ``kept`` is binary, since a cut can fall
    inside a character, and ``n_spans`` counts the stretches that went. Null
    texts are empty; texts shorter than ``length`` stay whole. Ids are integers
    and are only passed on: each row is a text of its own, also if its id is
    null or repeated, so of repeated rows all copies go.
    """
    named = numbered_rows(documents.select(F.col(id_column).cast("long").alias("name"), F.col(text_column).alias("text")), "id")
    docs = named.select("id", "text")
    region = F.collect_set(F.struct("at", "windows")).alias("regions")
    positions, repeated, prefix = docs, [], min(FIRST_PREFIX, length)
    while True:
        ranked = shared_anchor_runs(positions.where("text is not null").mapInArrow(_rank(length, prefix), RUN_SCHEMA))
        found = repeated_runs(ranked)
        repeated.append(found.where("copies > 1").select("id", "at", "windows"))
        if prefix == length:
            break
        positions = docs.join(found.where("crowded and id = first_id").groupBy("id").agg(region), "id")
        prefix = min(2 * prefix, length)
    regions = reduce(DataFrame.unionByName, repeated).groupBy("id").agg(region)
    return (named.join(regions, "id", "left").select(F.col("name").alias("id"), "text", "regions")
            .mapInArrow(_cut(length), "id long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", id_column))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text that also stands elsewhere."""
    kept = remove_repeated_strings(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

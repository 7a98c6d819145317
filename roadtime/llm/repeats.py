"""Runs of sliding windows that can be compared as a whole.

To find windows (of bytes or words) that occur more than once, not every
window needs a row. Each window has an anchor: the ``anchor`` symbols in it
with the smallest hash. Neighbouring windows with the same anchor form a run,
and equal windows always lie in runs with equal anchors. So a run whose anchor
occurs once holds no repeat, runs with equal text repeat window by window, and
only where different runs share an anchor must single windows be compared.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.llm.text import SpanHashes
from roadtime.session import scratch_root

RUN_SCHEMA = "anchor long, content long, id long, at int, windows int"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - width + step], values[width - step:]) if step < width else values


def window_runs(symbols: SpanHashes, row_ends: np.ndarray, window: int, anchor: int):
    """(row, start, number of windows, anchor hash, content hash) of every run.

    Starts count symbols from the beginning of the block. A row shorter than a
    window has no runs.
    """
    count = int(row_ends[-1]) if len(row_ends) else 0
    if count < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    anchors = symbols.fixed(anchor)
    least = _sliding_min(anchors, window - anchor + 1)
    last = np.repeat(row_ends - window, np.diff(row_ends, prepend=0))[:len(least)]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (anchors[:len(least) - 1] == least[:-1])
    row_starts = row_ends[:-1]
    new[row_starts[row_starts < len(new)]] = True
    start = np.flatnonzero(new & (np.arange(len(least)) <= last))
    stop = np.minimum(np.append(start[1:], len(least)), last[start] + 1)
    row = np.searchsorted(row_ends, start, side="right")
    return row, start, stop - start, least[start], symbols(start, stop + window - 1)


def stored(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """The rows, written once to the session's shared scratch folder.

    Joins read them as a plain table, so that Spark can split a side on which
    one key has very many rows.
    """
    folder = f"{scratch_root(rows.sparkSession)}/repeats-{uuid.uuid4().hex}"
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.parquet(folder)


def numbered_rows(rows: DataFrame, column: str) -> DataFrame:
    """The rows with a number each, never null and never the same.

    They are stored, since Spark may number them differently when it computes
    them again, and packed tightly, since they hold whole texts.
    """
    return stored(rows.withColumn(column, F.monotonically_increasing_id()), "zstd")


def shared_anchor_runs(runs: DataFrame) -> DataFrame:
    """The runs whose anchor occurs more than once, from a stored table.

    Counting first, with partial sums in every task, keeps frequent anchors
    from meeting in one task.
    """
    shared = stored(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    return stored(runs.join(shared, "anchor"))


def repeated_runs(runs: DataFrame) -> DataFrame:
    """Runs that hold or may hold repeats, with (first_id, copies, crowded).

    ``copies`` counts runs of equal text and ``first_id`` is the smallest id
    among them. ``crowded`` says that different texts share the anchor, so that
    their single windows may be equal.
    """
    classes = runs.groupBy("anchor", "content").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    crowded = classes.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", F.lit(True).alias("crowded"))
    classes = classes.join(crowded, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    return runs.join(stored(classes.where("copies > 1 or crowded")), ["anchor", "content"])

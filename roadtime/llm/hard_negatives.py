"""Hard negatives: rows of other labels that score nearly as high as a positive.

Candidates are stored along a Hilbert curve, label by label, in Parquet blocks
of near rows. Each block has a zone map: the least and greatest value in every
dimension. Interval arithmetic turns an anchor and a zone map into bounds for all
scores in the block. A block is read for an anchor only if a score in the
wanted window can be in it, and if the blocks that surely have enough higher ones
do not rule it out.

Anchors meet zone maps, and then blocks, in packs. The result is exact; how
many blocks are skipped depends on how far vectors form clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtime.llm.neighbours import Curve, fit_curves
from roadtime.llm.repeats import stored
from roadtime.llm.vectors import common_length, is_finite, matrix, packed_matrix

BLOCK_ROWS, PACK_ANCHORS, PACK_ZONES = 1000, 500, 2000
SAMPLE_ROWS = 10_000
LEAST = -(2**63 - 1)

BLOCK_SCHEMA = "block long, label long, n int, low binary, high binary, ids binary, vectors binary"
ANCHOR_SCHEMA = "anchor_id long, positive_id long, label long, vector array<double>, low long, high long"


def _placed(curve: Curve, scale: int) -> Callable:
    """Rows with whole components and their place on the curve."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(scale * matrix(batch["vector"]))
            vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1, dtype=np.int32) * whole.shape[1]), pa.array(whole.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], vectors, batch["anchor"], pa.array(curve.keys(whole))], ["id", "label", "vector", "anchor", "place"])
    return placed


def _blocks(rows: int) -> Callable:
    """Cut rows that come in order into blocks of one label."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, labels, vectors = batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"])
            cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
            for first, last in zip(cuts, cuts[1:]):
                for a in range(first, last, rows):
                    own = vectors[a:min(a + rows, last)]
                    yield pa.RecordBatch.from_pylist([{"block": block, "label": labels[a], "n": len(own), "low": own.min(0).tobytes(), "high": own.max(0).tobytes(),
                                                       "ids": ids[a:a + len(own)].tobytes(), "vectors": own.tobytes()}], _ARROW_BLOCK)
                    block += 1
    return blocks


_ARROW_BLOCK = pa.schema([("block", pa.int64()), ("label", pa.int64()), ("n", pa.int32()), *((c, pa.binary()) for c in ("low", "high", "ids", "vectors"))])


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in doubles where these hold them exactly."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return a @ b.T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, LEAST, -LEAST).astype(np.int64)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each anchor can have with a row of each zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    slack = 1e-12 * (np.abs(anchors) @ np.maximum(np.abs(low), np.abs(high)).T)
    least, most = up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack
    return np.nan_to_num(least, nan=-np.inf, neginf=-np.inf), np.nan_to_num(most, nan=np.inf, posinf=np.inf)


def _choose(same: bool, k: int) -> Callable:
    """For a pack of anchors and one of zone maps: the blocks to read, each with the anchors that need it."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, anchors, zones in zip(*(batch[c] for c in ("pack", "anchors", "zones"))):
                anchors, zones = pa.RecordBatch.from_struct_array(anchors.values), pa.RecordBatch.from_struct_array(zones.values)
                vectors = matrix(anchors["vector"])
                least, most = score_bounds(vectors, *(packed_matrix(b"".join(zones[c].to_pylist()), vectors.shape[1]) for c in ("low", "high")))
                low, high = anchors["low"].to_numpy()[:, None], anchors["high"].to_numpy()[:, None]
                useful = (anchors["label"].to_numpy()[:, None] == zones["label"].to_numpy()) == same
                # Scores that k rows surely reach: blocks wholly in the window, highest lower bound first. An anchor isn't its own match.
                rows = np.where(useful & (least >= low) & (most <= high), zones["n"].to_numpy(), 0)
                order = np.argsort(np.where(rows > 0, -least, np.inf), axis=1, kind="stable")
                enough = np.take_along_axis(rows, order, 1).cumsum(1) >= k + same
                reached = np.take_along_axis(np.take_along_axis(least, order, 1), enough.argmax(1)[:, None], 1)
                read = useful & (least <= high) & (most >= np.where(enough.any(1)[:, None], np.maximum(reached, low), low))
                for zone in np.flatnonzero(read.any(0)):
                    yield pa.RecordBatch.from_pydict({"pack": pa.array([pack.as_py()], pa.int64()), "block": zones["block"].slice(zone, 1),
                                                      "wanted": pa.array([np.flatnonzero(read[:, zone])], pa.list_(pa.int32()))})
    return choose


def _read(k: int) -> Callable:
    """The k best rows of a block in the window of each anchor that needs it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, wanted, ids, vectors in zip(*(batch[c] for c in ("anchors", "wanted", "ids", "vectors"))):
                anchors, ids = pa.RecordBatch.from_struct_array(anchors.values.take(wanted.values)), np.frombuffer(ids.as_buffer(), np.int64)
                own, first, again = np.unique(anchors["anchor_id"].to_numpy(), return_index=True, return_inverse=True)
                vector = matrix(anchors["vector"].take(pa.array(first)))
                scores = exact_products(vector, packed_matrix(vectors.as_buffer(), vector.shape[1]))[again]
                fits = (scores >= anchors["low"].to_numpy()[:, None]) & (scores <= anchors["high"].to_numpy()[:, None]) & (own[again][:, None] != ids)
                row, at = np.nonzero(fits)
                order = np.lexsort((ids[at], -scores[row, at], row))
                row, at = row[order], at[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, at = row[best], at[best]
                yield pa.RecordBatch.from_arrays([anchors["anchor_id"].take(pa.array(row)), anchors["positive_id"].take(pa.array(row)), pa.array(ids[at]), pa.array(scores[row, at].astype(np.int64))],
                                                 ["anchor_id", "positive_id", "id", "score"])
    return read


def _search(anchors: DataFrame, blocks: DataFrame, same: bool, k: int) -> DataFrame:
    """(anchor_id, positive_id, rank, id, score): the k best rows for each anchor row.

    They score from ``low`` to ``high`` and have the same label, or another one.
    """
    columns = [c.split()[0] for c in ANCHOR_SCHEMA.split(", ")]
    anchors, zones = stored(anchors.select(*columns)), blocks.select("block", "label", "n", "low", "high")
    packs, groups = -(-anchors.count() // PACK_ANCHORS), -(-blocks.count() // PACK_ZONES)
    packed = stored(anchors.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(max(packs, 1))).alias("pack")).agg(F.collect_list(F.struct(*columns)).alias("anchors")))
    zones = zones.groupBy(F.pmod(F.xxhash64("block"), F.lit(max(groups, 1))).alias("group")).agg(F.collect_list(F.struct(*zones.columns)).alias("zones"))
    chosen = (packed.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(groups, 1) - 1).cast("long")))).join(zones, "group")
              .select("pack", "anchors", "zones").mapInArrow(_choose(same, k), "pack long, block long, wanted array<int>"))
    found = (stored(chosen).join(blocks.select("block", "ids", "vectors"), "block").join(packed, "pack").select("anchors", "wanted", "ids", "vectors")
             .mapInArrow(_read(k), "anchor_id long, positive_id long, id long, score long"))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                   positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256, seed: int = 12) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components count as floor(``scale`` * x), so that scores, their inner
    products, are whole numbers. An anchor's positives are the ``positives`` best
    other rows of its label. For each, the ``negatives`` best rows of other labels
    are returned that score from ``window[0]`` to ``window[1]`` percent of the
    positive's score. Ties go to smaller ids. Scores beyond 64
    bits count as the greatest or least number of 64 bits. ``is_anchor`` is a condition on the
    rows of ``vectors``.

    Rows take no part without an id, label or vector, with a null or non-finite
    component, or with another length than most. Of rows with the same id, the one
    with the smallest label, then vector, counts. The curve is laid through at most
    ``SAMPLE_ROWS`` vectors; all are stored along it.
    """
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").cast("long").alias("label"),
                          F.col(f"`{vector_column}`").cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector")))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r"), F.max("anchor").alias("anchor")).select("id", "r.label", "r.vector", "anchor")
    length = common_length(rows, "vector")
    rows = stored(rows.where(F.size("vector") == length))
    sample = matrix(rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks()) if length else np.zeros((1, 1))
    placed = stored(rows.mapInArrow(_placed(fit_curves(np.floor(scale * sample), 1, 1, seed)[0], scale), "id long, label long, vector array<double>, anchor boolean, place long"))
    blocks = stored(placed.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id").select("id", "label", "vector").mapInArrow(_blocks(BLOCK_ROWS), BLOCK_SCHEMA))

    anchors = placed.where("anchor").select(F.col("id").alias("anchor_id"), F.lit(0).cast("long").alias("positive_id"), "label", "vector", F.lit(LEAST).alias("low"), F.lit(-LEAST).alias("high"))
    near = _search(anchors, blocks, True, positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = stored(near)
    share = [F.expr(f"cast(positive_score as decimal(20,0)) * {percent} / 100") for percent in window]
    windows = near.withColumns({"low": F.ceil(share[0]).cast("long"), "high": F.floor(share[1]).cast("long")}).where("low <= high")
    found = _search(windows.join(anchors.select("anchor_id", "label", "vector"), "anchor_id"), blocks, False, negatives)
    return (found.join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))

"""Nearest vectors by shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve,
several times over with other projections and shifts. Each order is cut into
cells of equal numbers of vectors. A query is compared with the cells around
its own in every order; the best of each are merged and ranked again by the
exact inner product.

The largest inner product is not the nearest point where lengths vary. So the
curves run through a sphere: vectors get one more coordinate that brings all to
the greatest length, and queries are stretched to it. There, both are the same.

Cells are shares of the table. They are as small as a sample allows in which the
neighbours are known: tight clusters need few comparisons, while vectors without
clusters, whose nearest neighbours are hardly nearer than the rest, need many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtime.llm.hilbert import hilbert_keys
from roadtime.sources.tables import table_path

PROJECTED, BITS = 8, 7
#: Most vectors and most queries that one task compares.
CANDIDATE_ROWS, QUERY_ROWS = 20_000, 20_000
#: Cells a curve may be cut into, finest first. With few of them, a query sees all.
CELL_COUNTS = (256, 128, 64, 48, 32, 24, 16, 12, 10, 8, 6, 4, 2, 1)


@dataclass
class Curve:
    projection: np.ndarray
    low: np.ndarray
    width: np.ndarray
    cuts: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        grid = (vectors @ self.projection - self.low) / self.width * (1 << BITS)
        return hilbert_keys(np.clip(grid, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_curves(sample: np.ndarray, curves: int, cells: int, seed: int) -> list[Curve]:
    """Curves through the space of the sample, cut so that cells hold equal shares of it."""
    random, found = np.random.default_rng(seed), []
    for _ in range(curves):
        size = sample.shape[1]
        projection = np.linalg.qr(random.normal(size=(size, min(size, PROJECTED))))[0]
        low, high = np.quantile(sample @ projection, [0.002, 0.998], axis=0)
        width = 1.5 * np.maximum(high - low, 1e-12)
        curve = Curve(projection, low - random.random(len(low)) * width / 3, width, np.zeros(0))
        curve.cuts = np.quantile(curve.keys(sample), np.arange(1, cells) / cells)
        found.append(curve)
    return found


def _length(vector: str) -> Column:
    """Length of a vector, taken relative to its largest number m so that no square overflows.

    The outer transform computes m once, not again for every number.
    """
    largest = F.array(F.array_max(F.transform(vector, F.abs)))
    return F.transform(largest, lambda m: m * F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x / m) * (x / m))))[0]


def _on_sphere(vectors: np.ndarray, longest: float, listed: np.ndarray) -> np.ndarray:
    """Points of length one: listed vectors with a further coordinate, queries stretched."""
    points = vectors / np.where(listed, longest, np.abs(vectors).max(1))[:, None]
    square = (points**2).sum(1)
    points[~listed] /= np.sqrt(square[~listed])[:, None]
    return np.column_stack([points, np.where(listed, np.sqrt(np.maximum(1 - square, 0)), 0)])


def _window(own, reach: int, cells: int):
    """First of the cells that a query in cell ``own`` is compared with."""
    return np.clip(own - reach, 0, max(cells - 2 * reach - 1, 0))


def choose_curves(sample: np.ndarray, longest: float, *, k: int, curves: int, reach: int, most_cells: int, recall: float,
                  seed: int, queries: int = 500) -> tuple[list[Curve], int]:
    """Curves with the most cells that find enough neighbours within the sample.

    Neighbours in a sample are further apart than in the table, so recall there
    is no smaller.
    """
    sample = np.unique(sample, axis=0)
    k = min(k, len(sample) - 1)
    asked = np.random.default_rng(seed).permutation(len(sample))[:queries]
    near = (sample[asked] / longest) @ (sample / longest).T
    near[np.arange(len(asked)), asked] = -np.inf
    near = np.argpartition(-near, max(k - 1, 0), axis=1)[:, :k]
    listed = _on_sphere(sample, longest, np.ones(len(sample), bool))
    placed = _on_sphere(sample[asked], longest, np.zeros(len(asked), bool))
    for cells in (c for c in CELL_COUNTS if c <= most_cells):
        fitted = fit_curves(listed, curves, cells, seed)
        seen = np.zeros(near.shape, bool)
        for curve in fitted:
            first = _window(np.searchsorted(curve.cuts, curve.keys(placed), side="right"), reach, cells)[:, None]
            cell = np.searchsorted(curve.cuts, curve.keys(listed), side="right")[near]
            seen |= (cell >= first) & (cell <= first + 2 * reach)
        if cells <= 2 * reach + 1:
            return fitted[:1], cells
        if seen.mean() >= recall:
            return fitted, cells
    raise AssertionError("one cell holds all vectors")


def _place(curves: list[Curve], longest: float) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("listed").to_numpy(zero_copy_only=False)
            if not len(listed):
                continue
            points = _on_sphere(_matrix(batch.column("vector")), longest, listed)
            cells = np.column_stack([np.searchsorted(c.cuts, c.keys(points), side="right") for c in curves]).astype(np.int32)
            cells = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1, dtype=np.int32) * len(curves)), pa.array(cells.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "vector", "listed")), cells], ["id", "vector", "listed", "cells"])
    return place


def _compare(k: int) -> Callable:
    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0))]
        if len(queries) and len(candidates):
            left, right = _matrix(queries["vector"]), _matrix(candidates["vector"])
            left_id, right_id = queries["id"].to_numpy(), candidates["id"].to_numpy()
            order = np.argsort(right_id)
            right, right_id = right[order], right_id[order]
            keep = min(2 * k + 2, len(right))
            for a in range(0, len(left), 256):
                near = left[a:a + 256] @ right.T
                near[left_id[a:a + 256, None] == right_id] = -np.inf
                best = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
                exact = (left[a:a + 256, None, :] * right[best]).sum(2)
                exact[np.isneginf(np.take_along_axis(near, best, 1))] = -np.inf
                order = np.lexsort((right_id[best], -exact))[:, :k]
                best, exact = np.take_along_axis(best, order, 1), np.take_along_axis(exact, order, 1)
                row, column = np.nonzero(exact > -np.inf)
                found.append((left_id[a:a + 256][row], right_id[best[row, column]], exact[row, column]))
        query, near, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query_id": pa.array(query.astype(np.int64)), "id": pa.array(near.astype(np.int64)), "score": pa.array(score)})
    return compare


def nearest_vectors(vectors: DataFrame, is_query, *, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 20,
                    curves: int = 4, reach: int = 2, recall: float = 0.93, sample_rows: int = 10_000, seed: int = 3) -> DataFrame:
    """The ``k`` nearest other vectors of each query: (query_id, rank, id, score).

    Nearness is the inner product in double precision, ties going to smaller
    ids. ``is_query`` is a condition on the rows of ``vectors``. A query looks at
    ``2 * reach + 1`` cells of each curve. Their size is chosen so that at least a
    share ``recall`` of the neighbours is found among the ``sample_rows`` vectors
    with the smallest hash of their id, through which the curves are laid; all
    vectors are indexed. A cell holds ``2 * k`` vectors or more.

    Vectors that are null, zero, hold a null or non-finite number or have another
    length than most take no part, nor do rows without an id. Of rows with the
    same id, any one counts. Of equal vectors only the ``k + 1`` smallest ids can be
    among the nearest, so only they are candidates.
    """
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("query"))
    rows = rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()).dropDuplicates(["id"])
    common = (rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.count_if("query").alias("queries"), F.max(_length("vector")).alias("longest"))
              .orderBy(F.desc("rows"), "n").first())
    if common is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_column), F.lit(0.0).alias("score")).limit(0)
    rows = rows.where(F.size("vector") == common["n"])
    sample = rows.select("vector", "id").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    fitted, cells = choose_curves(_matrix(sample["vector"]), common["longest"], k=k, curves=curves, reach=reach,
                                  most_cells=max(1, common["rows"] // (2 * k)), recall=recall, seed=seed)

    copies = Window.partitionBy("vector").orderBy("id")
    first = rows.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).select("id", "vector", F.lit(True).alias("listed"))
    queries = rows.where("query").select("id", "vector", F.lit(False).alias("listed"))
    schema = "id long, vector array<double>, listed boolean, cells array<int>"
    index = first.unionByName(queries).mapInArrow(_place(fitted, common["longest"]), schema)
    candidates = index.where("listed").select("id", "vector", F.posexplode("cells").alias("curve", "cell"))
    width = min(2 * reach + 1, cells)
    queries = index.where("not listed").select("id", "vector", F.posexplode("cells").alias("curve", "own"))
    start = F.greatest(F.lit(0), F.least(F.col("own") - reach, F.lit(cells - width)))
    queries = queries.withColumn("cell", F.explode(F.sequence(start, start + width - 1))).drop("own")

    slices = -(-common["rows"] // (cells * CANDIDATE_ROWS))
    blocks = max(1, -(-common["queries"] * width // (cells * QUERY_ROWS)))
    candidates = candidates.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    group = ["curve", "cell", "slice", "block"]
    found = queries.groupBy(*group).cogroup(candidates.groupBy(*group)).applyInArrow(_compare(k), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 20 == 0)

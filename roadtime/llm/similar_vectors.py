"""Groups of vectors that point in nearly the same direction.

Random projections are rounded to points of the E8 lattice, in several tables.
Vectors that share a cell, or of which one has the other's cell as its
neighbouring one, are compared exactly.

Many copies of a vector would make very many pairs. So vectors are first
gathered in balls: each lies within half the allowed angle of its ball's leader,
hence all of a ball are linked. Cells then hold balls, not vectors, and angles
between leaders mostly settle whether all or none of two balls' vectors are
linked. Only where they don't are the vectors of both compared, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.llm.components import connected_components
from roadtime.llm.lattice import lattice_cells
from roadtime.llm.repeats import numbered_rows, stored
from roadtime.llm.vectors import common_length, is_finite, matrix
from roadtime.sources.tables import table_path

#: Directions are compared to so many radians.
SLACK = 1e-9
#: Vectors of one ball that are compared at once with those of another.
BLOCK_VECTORS = 256


def _directions(tables: int, blocks: int, width: float, seed: int) -> Callable:
    def directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"])
            vectors = vectors / np.abs(vectors).max(1, keepdims=True)
            vectors /= np.sqrt((vectors ** 2).sum(1, keepdims=True))
            cells = lattice_cells(vectors, tables, blocks, width, seed).reshape(len(vectors), -1)
            ends = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1])
            yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], pa.array([v.tobytes() for v in vectors], pa.binary()), pa.ListArray.from_arrays(ends, pa.array(cells.ravel()))],
                                             ["row", "id", "unit", "cells"])
    return directions


def _units(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.float64).reshape(len(packed), -1)


def _with_cosine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last two columns, unit vectors, by their cosine."""
    for batch in batches:
        if len(batch):
            cosines = pa.array(np.clip((_units(batch.columns[-2]) * _units(batch.columns[-1])).sum(1), -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], cosines], [*batch.schema.names[:-2], "cosine"])


def _gathered(rows: DataFrame, rounds: int, angle: float) -> DataFrame:
    """(row, id, unit, cells, ball, away): the ball's leader and the angle to it.

    In every round, one table's cells each offer their first free vector as a
    leader. What no leader is near enough to becomes a ball of its own.
    """
    free, taken = rows, None
    for table in range(rounds):
        cell = F.col("cells")[2 * table]
        order = F.struct(F.col("id").isNull(), "id", "row")
        leaders = free.groupBy(cell.alias("cell")).agg(F.min_by(F.struct("row", "unit"), order).alias("leader"), F.count("*").alias("n")).where("n > 1")
        near = (free.withColumn("cell", cell).join(leaders, "cell").select("row", F.col("leader.row").alias("ball"), "unit", F.col("leader.unit").alias("other"))
                .mapInArrow(_with_cosine, "row long, ball long, cosine double"))
        near = stored(near.where((F.col("cosine") >= math.cos(angle / 2 - SLACK)) | (F.col("row") == F.col("ball")))
                      .select("row", "ball", F.when(F.col("row") != F.col("ball"), F.acos("cosine")).otherwise(0.0).alias("away")))
        several = near.groupBy("ball").count().where("count > 1").select("ball")
        near = near.join(several, "ball")
        taken = near if taken is None else taken.unionByName(near)
        free = stored(free.join(near, "row", "left_anti"))
    alone = free.select("row", F.col("row").alias("ball"), F.lit(0.0).alias("away"))
    return stored(rows.join(taken.unionByName(alone), "row"))


def _compare_blocks(least: float) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, rows_a, rows_b, units_a, units_b in zip(*(batch[c] for c in ("a", "b", "rows_a", "rows_b", "units_a", "units_b"))):
                linked = _units(units_a.values) @ _units(units_b.values).T >= least
                for ball, other, rows, n in ((a, b, rows_a, linked.sum(1)), (b, a, rows_b, linked.sum(0))):
                    some = n > 0
                    yield pa.RecordBatch.from_pydict({"row": rows.values.filter(pa.array(some)), "n": pa.array(n[some]), "a": pa.array([ball.as_py()] * some.sum(), pa.int64()),
                                                      "b": pa.array([other.as_py()] * some.sum(), pa.int64())})
    return compare


def similar_vectors(vectors: DataFrame, *, least_cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding",
                    tables: int = 10, blocks: int = 2, width: float = 0.25, gathering_rounds: int = 3, seed: int = 13) -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Two rows are linked when the cosine of their vectors is ``least_cosine`` or
    more. ``n_links`` counts the rows linked directly, ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the row that has it. With
    the defaults, 98 of 100 pairs at a cosine of 0.95 are found, and nearly all
    closer ones. Finer cells (more ``blocks``, a smaller ``width``) save
    comparisons in larger tables and need more ``tables``.

    Vectors that are null, empty or zero, hold a null or non-finite number or
    have another length than most are linked to nothing. Repeated rows are linked
    like any two rows. Rows without an id are linked too; they are kept only if no
    row that links lead to has an id.
    """
    rows = numbered_rows(vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector")), "row")
    usable = rows.where(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    units = stored(usable.where(F.size("vector") == common_length(usable, "vector")).select("row", "id", "vector")
                   .mapInArrow(_directions(tables, blocks, width, seed), "row long, id long, unit binary, cells array<long>"))
    angle = math.acos(least_cosine)
    members = _gathered(units, gathering_rounds, angle)
    balls = stored(members.groupBy("ball").agg(F.count("*").alias("n"), F.max("away").alias("radius"), F.min("id").alias("least_id"))
                   .join(units.select(F.col("row").alias("ball"), "unit"), "ball"))

    places = members.select("ball", F.posexplode("cells").alias("place", "cell"))
    places = stored(places.select("ball", F.floor(F.col("place") / 2).alias("table"), "cell", (F.col("place") % 2 == 0).alias("own"))
                    .groupBy("table", "cell", "ball").agg(F.max("own").alias("own")))
    owners = places.where("own").select("table", "cell", F.col("ball").alias("other"))
    met = places.join(owners, ["table", "cell"]).where("ball != other").select(F.least("ball", "other").alias("a"), F.greatest("ball", "other").alias("b")).distinct()
    met = (met.join(balls.select(F.col("ball").alias("a"), F.col("n").alias("n_a"), F.col("radius").alias("radius_a"), F.col("unit").alias("unit_a")), "a")
           .join(balls.select(F.col("ball").alias("b"), F.col("n").alias("n_b"), F.col("radius").alias("radius_b"), F.col("unit").alias("unit_b")), "b")
           .select("a", "b", "n_a", "n_b", (F.col("radius_a") + F.col("radius_b")).alias("spread"), "unit_a", "unit_b")
           .mapInArrow(_with_cosine, "a long, b long, n_a long, n_b long, spread double, cosine double"))
    single = (F.col("n_a") == 1) & (F.col("n_b") == 1)
    apart = F.acos("cosine")
    met = stored(met.withColumn("all", F.when(single, F.col("cosine") >= least_cosine).otherwise(apart + F.col("spread") <= angle - SLACK))
                 .where(F.col("all") | ~single & (apart - F.col("spread") <= angle + SLACK)))

    unsure = met.where("not all").select("a", "b")
    packed = (members.join(unsure.select(F.explode(F.array("a", "b")).alias("ball")).distinct(), "ball").join(balls.select("ball", "n"), "ball")
              .groupBy("ball", F.pmod(F.xxhash64("row"), F.ceil(F.col("n") / BLOCK_VECTORS)).alias("block"))
              .agg(F.collect_list(F.struct("row", "unit")).alias("m")).select("ball", F.col("m.row").alias("rows"), F.col("m.unit").alias("units")))
    compared = stored(unsure.join(packed.select(F.col("ball").alias("a"), F.col("rows").alias("rows_a"), F.col("units").alias("units_a")), "a")
                      .join(packed.select(F.col("ball").alias("b"), F.col("rows").alias("rows_b"), F.col("units").alias("units_b")), "b")
                      .mapInArrow(_compare_blocks(least_cosine), "row long, n long, a long, b long"))

    sure = met.where("all")
    links = sure.select("a", "b").unionByName(compared.select("a", "b")).distinct()
    nodes = connected_components(links)
    first_ids = (balls.select("ball", "least_id").join(nodes.select(F.col("node").alias("ball"), "component"), "ball", "left")
                 .withColumn("component", F.coalesce("component", "ball")))
    component_ids = first_ids.groupBy("component").agg(F.min("least_id").alias("component_id"))
    beside = (sure.select(F.col("a").alias("ball"), F.col("n_b").alias("n")).unionByName(sure.select(F.col("b").alias("ball"), F.col("n_a").alias("n")))
              .groupBy("ball").agg(F.sum("n").alias("beside")))
    of_ball = (first_ids.join(component_ids, "component").join(balls.select("ball", "n"), "ball").join(beside, "ball", "left")
               .select("ball", "component_id", (F.col("n") - 1 + F.coalesce("beside", F.lit(0))).alias("of_ball")))
    of_row = compared.groupBy("row").agg(F.sum("n").alias("of_row"))
    found = members.select("row", "ball").join(of_ball, "ball").join(of_row, "row", "left").select("row", "component_id", (F.col("of_ball") + F.coalesce("of_row", F.lit(0))).alias("n_links"))
    found = rows.select("row", "id").join(found.withColumn("linked", F.lit(True)), "row", "left")
    component = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings have a cosine of 0.95 or more, whatever their labels."""
    return similar_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))

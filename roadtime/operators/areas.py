"""Division of the road network into compact areas of similar size.

Links are first put in an order in which near links are near: clusters of links
merge with the cluster they are most closely connected to, round by round, and
the order follows the tree of merges. Equal stretches of that order are compact
areas already. Then links at the borders move to the area that most of
their neighbours are in, as long as that cuts fewer connections and no area grows
too large.

Every step is a join or an aggregate over the network, so neither the network nor
an area has to fit one task. A round at least halves the clusters that are
connected in pairs, so rounds grow with the logarithm of the network.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtime.session import written

SIZE_MARGIN = 1.1


def following_pairs(links: DataFrame) -> DataFrame:
    """(link_id, next_link_id) for different links, the second starting where the first ends."""
    return (links.select("link_id", F.col("to_node").alias("node"))
            .join(links.select(F.col("link_id").alias("next_link_id"), F.col("from_node").alias("node")), "node")
            .where("link_id != next_link_id").select("link_id", "next_link_id"))


def with_position(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their 0-based ``position`` in the given order.

    They are sorted by ranges; only the sizes of the ranges go through the
    driver.
    """
    rows = written(rows.orderBy(*order).withColumn("position", F.monotonically_increasing_id()))
    part, before, offsets = F.shiftright("position", 33), 0, []
    for size in rows.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets += [F.lit(size["part"]), F.lit(before)]
        before += size["count"]
    offset = F.element_at(F.create_map(*offsets), part) if offsets else F.lit(0)
    return rows.withColumn("position", (offset + F.col("position").bitwiseAND((1 << 33) - 1)).cast("long"))


def _merged(edges: DataFrame) -> DataFrame:
    """(cluster, into, turn): which clusters merge into which in this round.

    ``edges`` has (a, b, weight, size_a, size_b) in both directions. Two clusters
    that are each other's closest merge. Others join their closest one if that
    merges.
    """
    closeness = F.struct((F.col("weight") / (F.col("size_a").cast("double") * F.col("size_b"))).alias("w"),
                         F.xxhash64(F.least("a", "b"), F.greatest("a", "b")).alias("h"), F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    chosen = written(edges.groupBy("a").agg(F.max_by("b", closeness).alias("b")))
    back = chosen.select(F.col("a").alias("b"), F.col("b").alias("a"))
    pairs = chosen.join(back, ["a", "b"])
    first = pairs.select(F.col("a").alias("cluster"), F.least("a", "b").alias("into"))
    others = (chosen.join(first.select(F.col("cluster").alias("a")), "a", "left_anti")
              .join(first.select(F.col("cluster").alias("b"), "into"), "b").select(F.col("a").alias("cluster"), "into"))
    return first.unionByName(others)


def near_order(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """(link_id, position): the links in an order that keeps near links together."""
    paths = links.select("link_id", F.col("link_id").alias("cluster"), F.array(F.col("link_id")).alias("path"))
    edges = written(pairs.select(F.col("link_id").alias("a"), F.col("next_link_id").alias("b"))
                        .unionByName(pairs.select(F.col("next_link_id").alias("a"), F.col("link_id").alias("b")))
                        .groupBy("a", "b").agg(F.count("*").alias("weight"))
                        .withColumns({"size_a": F.lit(1).cast("long"), "size_b": F.lit(1).cast("long")}))
    while not edges.isEmpty():
        merged = written(_merged(edges))
        paths = written(paths.join(merged, "cluster", "left").select(
            "link_id", F.coalesce("into", "cluster").alias("cluster"), F.when(F.col("into").isNotNull(), F.array_prepend("path", F.col("into"))).otherwise(F.col("path")).alias("path")))
        sizes = paths.groupBy("cluster").agg(F.count("*").alias("size"))
        for end in "ab":
            edges = (edges.join(merged.select(F.col("cluster").alias(end), "into"), end, "left").withColumn(end, F.coalesce("into", end)).drop("into"))
        edges = edges.where("a != b").groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        for end in "ab":
            edges = edges.join(sizes.select(F.col("cluster").alias(end), F.col("size").alias(f"size_{end}")), end)
        edges = written(edges)
    return with_position(paths.select("link_id", "path"), "path").drop("path")


def cut_pairs(areas: DataFrame, pairs: DataFrame) -> int:
    """How many pairs of following links have their links in different areas."""
    both = (pairs.join(areas, "link_id").withColumnRenamed("area", "own")
            .join(areas.select(F.col("link_id").alias("next_link_id"), "area"), "next_link_id"))
    return both.where("own != area").count()


def _with_moves(areas: DataFrame, pairs: DataFrame, most: int, turn: int) -> DataFrame:
    """The areas after half of the links moved to where most of their neighbours are.

    The other half stays, so that neighbours do not change places. An area takes
    the links that gain most, as far as it has room.
    """
    ties = pairs.unionByName(pairs.select(F.col("next_link_id").alias("link_id"), F.col("link_id").alias("next_link_id")))
    beside = ties.join(areas.select(F.col("link_id").alias("next_link_id"), F.col("area").alias("other")), "next_link_id").groupBy("link_id", "other").agg(F.count("*").alias("n"))
    beside = beside.join(areas, "link_id").where(F.pmod(F.xxhash64("link_id", F.lit(turn)), F.lit(2)) == 0)
    best = beside.groupBy("link_id").agg(F.max_by("other", F.when(F.col("other") != F.col("area"), F.struct("n", -F.col("other")))).alias("target"),
                                         F.max(F.when(F.col("other") != F.col("area"), F.col("n"))).alias("there"),
                                         F.coalesce(F.max(F.when(F.col("other") == F.col("area"), F.col("n"))), F.lit(0)).alias("here"))
    sizes = areas.groupBy(F.col("area").alias("target")).agg(F.count("*").alias("size"))
    keenest = Window.partitionBy("target").orderBy(F.desc(F.col("there") - F.col("here")), "link_id")
    moves = (best.where("there > here").join(sizes, "target").withColumn("turn", F.row_number().over(keenest))
             .where(F.col("turn") <= most - F.col("size")).select("link_id", "target"))
    return areas.join(moves, "link_id", "left").select("link_id", F.coalesce("target", "area").alias("area"))


def network_areas(links: DataFrame, n_areas: int = 8, turns: int = 8) -> DataFrame:
    """(link_id, area) with areas 0 to ``n_areas`` - 1, for one row per link_id.

    No area has more than 1.1 times its share of the links, rounded up. The areas
    never cut more connections than equally long ranges of link ids do. A new
    area map replaces the last one only if it cuts fewer, so the result
    does not depend on how links were numbered or stored.
    """
    if n_areas < 1:
        raise ValueError("there must be at least one area")
    links = written(links.select("link_id", "from_node", "to_node"))
    pairs, count = written(following_pairs(links)), links.count()

    def stretch(position: str) -> Column:
        return F.floor(F.col(position) * n_areas / max(count, 1)).cast("int").alias("area")

    best = written(near_order(links, pairs).select("link_id", stretch("position")))
    by_id = with_position(links.select("link_id"), "link_id").select("link_id", stretch("position"))
    cut, cut_by_id = cut_pairs(best, pairs), cut_pairs(by_id, pairs)
    if cut_by_id < cut:
        best, cut = by_id, cut_by_id
    most, idle = max(math.ceil(count / n_areas), math.floor(SIZE_MARGIN * count / n_areas)), 0
    for turn in range(turns):
        moved = written(_with_moves(best, pairs, most, turn))
        if (now := cut_pairs(moved, pairs)) < cut:
            best, cut, idle = moved, now, 0
        elif (idle := idle + 1) == 2:
            break
    return best

"""The shape of the road network: which links can reach each other, and which
ones follow each other without a junction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtime.functions.scalars import is_finite
from roadtime.session import written


def _least_reaching(edges: DataFrame, labels: DataFrame, doublings: int = 3) -> DataFrame:
    """(node, label): the least label that reaches each node along the edges (a, b).

    Edges are first joined with themselves, so that a round covers up to
    2**doublings of them.
    """
    for _ in range(doublings):
        onward = edges.select(F.col("a").alias("b"), F.col("b").alias("c"))
        edges = written(edges.unionByName(edges.join(onward, "b").where("a != c").select("a", F.col("c").alias("b"))).distinct())
    labels = written(labels.withColumn("new", F.lit(True)))
    while not labels.where("new").isEmpty():
        handed = labels.where("new").join(edges, F.col("node") == F.col("a")).select(F.col("b").alias("node"), "label", F.lit(None).cast("long").alias("before"))
        labels = written(labels.select("node", "label", F.col("label").alias("before")).unionByName(handed).groupBy("node")
                         .agg(F.min("label").alias("label"), F.min("before").alias("before"))
                         .select("node", "label", (F.col("before").isNull() | (F.col("label") < F.col("before"))).alias("new")))
    return labels.select("node", "label")


def mutual_groups(edges: DataFrame) -> DataFrame:
    """(node, group): nodes that can reach each other along edges (a, b) share a group.

    Nodes joined in both directions are merged first, which leaves little of a
    network of two-way streets. In what is left, each node learns the least node
    that reaches it and the least one that it reaches. If they are the same, it is
    in that node's group. Edges between nodes that learned different ones lie on
    no circle and are dropped, until no edge is left. Nodes without edges are left
    out.
    """
    edges, merges = written(edges.where("a != b").distinct()), []
    while not edges.isEmpty():
        back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        both = written(edges.join(back, ["a", "b"]))
        if not both.isEmpty():
            ends = both.select(F.col("a").alias("node")).distinct()
            merged = _least_reaching(both, ends.withColumn("label", F.col("node")))
        else:
            nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
            reached_by = _least_reaching(edges, nodes)
            reaches = _least_reaching(edges.select(F.col("b").alias("a"), F.col("a").alias("b")), nodes)
            known = written(reached_by.join(reaches.withColumnRenamed("label", "back"), "node"))
            merged = known.where("label = back").select("node", "label")
            for end in "ab":
                edges = edges.join(known.where("label != back").select(F.col("node").alias(end), F.struct("label", "back").alias(f"known_{end}")), end)
            edges = edges.where("known_a = known_b").select("a", "b")
        merged = written(merged)
        merges.append(merged)
        for end in "ab":
            edges = edges.join(merged.select(F.col("node").alias(end), "label"), end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
        edges = written(edges.where("a != b").distinct())
    groups = None
    for merged in merges:
        step = merged.select("node", F.col("label").alias("group"))
        if groups is None:
            groups = step
        else:
            moved = groups.join(step.select(F.col("node").alias("group"), F.col("group").alias("next")), "group", "left")
            groups = moved.select("node", F.coalesce("next", "group").alias("group")).unionByName(step.join(groups, "node", "left_anti"))
        groups = written(groups)
    return groups


def routable_groups(links: DataFrame) -> DataFrame:
    """(link_id, group_id, n_links, in_network) for one row per link_id.

    Links that can all reach each other share a group, named after the smallest
    link_id. They are the links whose two ends can reach each other. ``in_network``
    marks the group with the most links, ties going to the smaller group_id.
    """
    links = written(links.select("link_id", "from_node", "to_node"))
    nodes = mutual_groups(links.select(F.col("from_node").alias("a"), F.col("to_node").alias("b")))
    ends = links
    if nodes is not None:
        for end in ("from", "to"):
            ends = ends.join(nodes.select(F.col("node").alias(f"{end}_node"), F.col("group").alias(f"{end}_group")), f"{end}_node", "left")
        ends = ends.select("link_id", *(F.coalesce(f"{end}_group", f"{end}_node").alias(f"{end}_node") for end in ("from", "to")))
    ends = ends.withColumn("alone", F.when(F.col("from_node") != F.col("to_node"), F.col("link_id")))
    groups = ends.groupBy("from_node", "alone").agg(F.min("link_id").alias("group_id"), F.count("*").alias("n_links"))
    largest = groups.orderBy(F.desc("n_links"), "group_id").limit(1).select(F.col("group_id").alias("largest"))
    groups = groups.join(largest, F.col("group_id") == F.col("largest"), "left")
    named = ends.join(groups, ends["from_node"].eqNullSafe(groups["from_node"]) & ends["alone"].eqNullSafe(groups["alone"]))
    return named.select("link_id", "group_id", "n_links", F.col("largest").isNotNull().alias("in_network"))


def _chain_starts(steps: DataFrame) -> DataFrame:
    """(link_id, start, depth, least): the first link of each link's chain, by pointer jumping.

    ``steps`` has (link_id, before). Every round doubles how far back links
    look. On loops, which have no first link, ``start`` stays NULL and ``least`` is
    the smallest id of the loop.
    """
    at = written(steps.select("link_id", "before", F.when(F.col("before").isNull(), F.col("link_id")).alias("start"), F.when(F.col("before").isNull(), 0).otherwise(1).cast("long").alias("depth"),
                              F.least("link_id", "before").alias("least")))
    signature = None
    while True:
        state = at.where("start is null").agg(F.count("*"), F.sum(F.col("least").cast("decimal(38,0)"))).first()
        if tuple(state) == signature or not state[0]:
            return at.select("link_id", "start", "depth", "least")
        signature = tuple(state)
        earlier = at.select(F.col("link_id").alias("before"), F.col("before").alias("further"), F.col("start").alias("its_start"), F.col("depth").alias("more"), F.col("least").alias("its_least"))
        jumped = at.where("start is null").join(earlier, "before").select(
            "link_id", F.col("further").alias("before"), F.col("its_start").alias("start"), (F.col("depth") + F.col("more")).alias("depth"), F.least("least", "its_least").alias("least"))
        at = written(at.where("start is not null").unionByName(jumped))


def merged_roads(links: DataFrame) -> DataFrame:
    """Roads: longest chains of links that follow each other without a junction.

    A link continues another if it is the only way on, and the other the only way
    there, turning back aside. One row per road: road_id (its smallest link_id),
    its links in driving order, their number, both end nodes, the length, and the
    free-flow time, NULL if a link has no free speed. A loop starts at its smallest
    link_id. ``links`` must hold one row per link_id.
    """
    ends = links.select("link_id", "from_node", "to_node")
    onward = ends.select(F.col("link_id").alias("next_id"), F.col("from_node").alias("to_node"), F.col("to_node").alias("next_to"))
    ways = ends.join(onward, "to_node").where("next_to != from_node").select("link_id", "next_id")
    ways = ways.withColumns({"on": F.count("*").over(Window.partitionBy("link_id")), "there": F.count("*").over(Window.partitionBy("next_id"))})
    before = ways.where("on = 1 and there = 1").select(F.col("next_id").alias("link_id"), F.col("link_id").alias("before"))
    steps = written(ends.select("link_id").join(before, "link_id", "left"))
    found = _chain_starts(steps)
    loops = written(found.where("start is null").select("link_id", "least"))
    opened = loops.join(steps, "link_id").select("link_id", F.when(F.col("link_id") != F.col("least"), F.col("before")).alias("before"))
    found = found.where("start is not null").unionByName(_chain_starts(opened)).select("link_id", "start", "depth")
    time = F.when(is_finite("free_speed") & (F.col("free_speed") > 0), F.col("length") / F.col("free_speed"))
    roads = found.join(links.withColumn("time", time), "link_id").groupBy("start").agg(
        F.min("link_id").alias("road_id"), F.array_sort(F.collect_list(F.struct("depth", "link_id"))).alias("links"), F.count("*").cast("int").alias("n_links"),
        F.min_by("from_node", "depth").alias("from_node"), F.max_by("to_node", "depth").alias("to_node"), F.sum("length").alias("length"),
        F.when(F.count("time") == F.count("*"), F.sum("time")).alias("freeflow_time"))
    return roads.select("road_id", F.col("links.link_id").alias("links"), "n_links", "from_node", "to_node", "length", "freeflow_time")

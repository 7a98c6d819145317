"""The road network as a graph: node degrees, neighbours by hop level and
neighbour attribute statistics.

Link b follows link a when ``a.to_node = b.from_node``. Neighbours of a link
at level k are the links at shortest follow-distance exactly k (OutLinks) or
against the direction (InLinks), the link itself excluded.

The network is a dimension (tens of thousands of links even for very large
traffic tables), but its neighbourhoods fan out quickly, so the search is a
level-by-level frontier join: each level joins only the previous level's
frontier to the adjacency, drops pairs already reached, and is materialised
before the next level so the plan does not grow with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtime.schema import ATTRIBUTES, DEFAULT_LEVELS, DEGREE_COLUMNS, DIRECTIONS, LINK_ATTRIBUTE_COLUMNS, STATS
from roadtime.session import cut_lineage


def node_degrees(links: DataFrame) -> DataFrame:
    """In, out and total link counts at each link's from-node and to-node.

    InLinksSize counts links ending at the node, OutLinksSize links starting
    there, the link itself included; counts are 0 when no link qualifies.
    """
    ends = links.select("link_id", "from_node", "to_node")
    out_deg = ends.groupBy(F.col("from_node").alias("node")).agg(F.count(F.lit(1)).alias("n_out"))
    in_deg = ends.groupBy(F.col("to_node").alias("node")).agg(F.count(F.lit(1)).alias("n_in"))
    deg = out_deg.join(in_deg, "node", "full")

    def at(node_col: str, prefix: str) -> DataFrame:
        d = deg.select(F.col("node").alias(node_col),
                       F.coalesce("n_in", F.lit(0)).cast("int").alias(f"{prefix}_InLinksSize"),
                       F.coalesce("n_out", F.lit(0)).cast("int").alias(f"{prefix}_OutLinksSize"))
        return d.withColumn(f"{prefix}_TotalLinksSize",
                            F.col(f"{prefix}_InLinksSize") + F.col(f"{prefix}_OutLinksSize"))

    out = ends.join(at("from_node", "FromNode"), "from_node", "left").join(at("to_node", "ToNode"), "to_node", "left")
    cols = []
    for prefix in ("FromNode", "ToNode"):
        for kind in ("In", "Out", "Total"):
            name = f"{prefix}_{kind}LinksSize"
            cols.append(F.coalesce(F.col(name), F.lit(0)).cast("int").alias(name))
    return out.select("link_id", *cols)


def adjacency(links: DataFrame) -> DataFrame:
    """One-hop steps in both directions: (direction, src, dst), src excluded as its own dst.

    OutLinks steps go from a link to the links starting at its to-node;
    InLinks steps go from a link to the links ending at its from-node.
    """
    ends = links.select("link_id", "from_node", "to_node")
    a = ends.alias("a")
    b = ends.alias("b")
    forward = (a.join(b, F.col("a.to_node") == F.col("b.from_node"))
               .select(F.col("a.link_id").alias("src"), F.col("b.link_id").alias("dst"))
               .where(F.col("src") != F.col("dst")))
    out_steps = forward.select(F.lit("OutLinks").alias("direction"), "src", "dst")
    in_steps = forward.select(F.lit("InLinks").alias("direction"),
                              F.col("dst").alias("src"), F.col("src").alias("dst"))
    return out_steps.unionByName(in_steps)


def link_neighbours(links: DataFrame, depth: int = DEFAULT_LEVELS) -> DataFrame:
    """(link_id, direction, level, neighbour_id) at shortest hop distance 1..depth.

    ``links`` must hold one row per link_id.
    """
    if depth < 1:
        raise ValueError("depth must be at least 1")
    steps = cut_lineage(adjacency(links))
    frontier = steps.select("direction", F.col("src").alias("link_id"), F.col("dst").alias("neighbour_id"))
    reached = frontier.withColumn("level", F.lit(1))
    reached = cut_lineage(reached)
    levels = [reached]
    frontier = reached
    for k in range(2, depth + 1):
        nxt = (frontier.alias("f")
               .join(steps.alias("s"), (F.col("f.direction") == F.col("s.direction"))
                     & (F.col("f.neighbour_id") == F.col("s.src")))
               .select(F.col("f.direction").alias("direction"), F.col("f.link_id").alias("link_id"),
                       F.col("s.dst").alias("neighbour_id"))
               .where(F.col("neighbour_id") != F.col("link_id"))
               .distinct())
        seen = levels[0].select("direction", "link_id", "neighbour_id")
        for lv in levels[1:]:
            seen = seen.unionByName(lv.select("direction", "link_id", "neighbour_id"))
        nxt = nxt.join(seen, ["direction", "link_id", "neighbour_id"], "left_anti").withColumn("level", F.lit(k))
        frontier = cut_lineage(nxt)
        levels.append(frontier)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("link_id", "direction", F.col("level").cast("int").alias("level"), "neighbour_id")


def _grid(levels: int, with_attributes: bool) -> F.Column:
    """A literal array of (direction, [attribute,] level) structs to explode per link,
    so every link gets every combination without a join."""
    items = []
    for d in DIRECTIONS:
        if with_attributes:
            for a, _ in ATTRIBUTES:
                for k in range(1, levels + 1):
                    items.append(F.struct(F.lit(d).alias("direction"), F.lit(a).alias("attribute"),
                                          F.lit(k).alias("level")))
        else:
            for k in range(1, levels + 1):
                items.append(F.struct(F.lit(d).alias("direction"), F.lit(k).alias("level")))
    return F.explode(F.array(*items))


def neighbour_attribute_stats(links: DataFrame, neighbours: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Long form: per link, direction, level and attribute, n_values and the six
    statistics (total, min, max, median, avg, std) over neighbours with a
    non-NULL, non-NaN value; all six are 0 when there is none. Every link gets
    every (direction, level, attribute) row."""
    attr_cols = [F.struct(F.lit(name).alias("attribute"), F.col(col).alias("value")) for name, col in ATTRIBUTES]
    nbr_attrs = links.select(F.col("link_id").alias("neighbour_id"), F.explode(F.array(*attr_cols)).alias("a"))
    nbr_attrs = nbr_attrs.select("neighbour_id", F.col("a.attribute").alias("attribute"),
                                 F.when(~F.isnan("a.value"), F.col("a.value")).alias("value"))
    per_level = (neighbours.join(nbr_attrs, "neighbour_id")
                 .groupBy("link_id", "direction", "level", "attribute")
                 .agg(F.count("value").alias("n_values"),
                      F.sum("value").alias("total"), F.min("value").alias("min"), F.max("value").alias("max"),
                      F.percentile("value", 0.5).alias("median"), F.avg("value").alias("avg"),
                      F.stddev_pop("value").alias("std")))
    grid = links.select("link_id", _grid(levels, True).alias("g")).select(
        "link_id", "g.direction", "g.attribute", F.col("g.level").cast("int").alias("level"))
    out = grid.join(per_level, ["link_id", "direction", "level", "attribute"], "left")
    zero = F.lit(0.0)
    return out.select("link_id", "direction", "attribute", "level",
                      F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
                      *[F.when(F.col("n_values") > 0, F.col(s)).otherwise(zero).cast("double").alias(s)
                        for s in ("total", "min", "max", "median", "avg", "std")])


def neighbour_reach_counts(links: DataFrame, neighbours: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Per link, direction and level: neighbours at exactly that level and within it."""
    at = neighbours.groupBy("link_id", "direction", "level").agg(F.count(F.lit(1)).alias("at_level"))
    grid = links.select("link_id", _grid(levels, False).alias("g")).select(
        "link_id", "g.direction", F.col("g.level").cast("int").alias("level"))
    out = grid.join(at, ["link_id", "direction", "level"], "left").withColumn(
        "at_level", F.coalesce("at_level", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("link_id", "direction").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    return out.select("link_id", "direction", "level", "at_level",
                      F.sum("at_level").over(w).cast("bigint").alias("within_level"))


def dead_end_links(links: DataFrame) -> DataFrame:
    """Links with no successor or no predecessor (other than themselves)."""
    steps = adjacency(links).where(F.col("direction") == "OutLinks")
    succ = steps.select(F.col("src").alias("link_id")).distinct().withColumn("has_successor", F.lit(True))
    pred = steps.select(F.col("dst").alias("link_id")).distinct().withColumn("has_predecessor", F.lit(True))
    out = (links.select("link_id").join(succ, "link_id", "left").join(pred, "link_id", "left")
           .select("link_id", F.coalesce("has_successor", F.lit(False)).alias("has_successor"),
                   F.coalesce("has_predecessor", F.lit(False)).alias("has_predecessor")))
    return out.where(~F.col("has_successor") | ~F.col("has_predecessor"))


def _stat_slot(direction: F.Column, attribute: F.Column, level: F.Column, levels: int) -> F.Column:
    d_idx = F.when(direction == "OutLinks", 0).otherwise(1)
    a_idx = F.lit(0)
    for i, (name, _) in enumerate(ATTRIBUTES):
        a_idx = F.when(attribute == name, F.lit(i)).otherwise(a_idx)
    return (d_idx * len(ATTRIBUTES) + a_idx) * levels + (level - 1)


def fill_zero(c: F.Column) -> F.Column:
    """NULL and NaN become 0; infinity stays."""
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def link_metadata(links: DataFrame, levels: int = DEFAULT_LEVELS, neighbours: DataFrame | None = None) -> DataFrame:
    """One row per link: own attributes, end-node degrees, the neighbour
    statistics as one ordered array (direction, attribute, level, statistic)
    and the per-level out/in flow-capacity ratios, every NULL or NaN number
    turned into 0.

    The 50 (direction, attribute, level) groups of a link are gathered into
    one array per link (a bounded group of 50 entries) instead of a pivot, so
    the plan stays narrow.
    """
    links = links.select("link_id", "from_node", "to_node", "length", "capacity",
                         "flow_capacity", "lanes", "free_speed")
    nbrs = link_neighbours(links, levels) if neighbours is None else neighbours
    long = neighbour_attribute_stats(links, nbrs, levels)
    slot = _stat_slot(F.col("direction"), F.col("attribute"), F.col("level"), levels)
    entries = long.select("link_id", F.struct(slot.alias("slot"),
                                              F.array(*[F.col(s) for s in ("total", "min", "max", "median",
                                                                           "avg", "std")]).alias("v")).alias("e"))
    per_link = entries.groupBy("link_id").agg(F.array_sort(F.collect_list("e")).alias("es"))
    stats = F.flatten(F.transform(F.col("es"), lambda e: e["v"]))
    wide = per_link.select("link_id", stats.alias("neighbour_stats"))
    fc = [i for i, (n, _) in enumerate(ATTRIBUTES) if n == "FlowCapacity"][0]

    def total_slot(direction_idx: int, level: int) -> int:
        return ((direction_idx * len(ATTRIBUTES) + fc) * levels + (level - 1)) * len(STATS)

    ratios = F.array(*[F.try_divide(F.col("neighbour_stats")[total_slot(0, k)],
                                    F.col("neighbour_stats")[total_slot(1, k)]) for k in range(1, levels + 1)])
    wide = wide.withColumn("flow_capacity_out_in_ratio", ratios)
    degrees = node_degrees(links)
    out = links.join(degrees, "link_id").join(wide, "link_id")
    return out.select("link_id", *[fill_zero(F.col(c)).alias(c) for c in LINK_ATTRIBUTE_COLUMNS],
                      *DEGREE_COLUMNS,
                      F.transform("neighbour_stats", fill_zero).alias("neighbour_stats"),
                      F.transform("flow_capacity_out_in_ratio", fill_zero).alias("flow_capacity_out_in_ratio"))

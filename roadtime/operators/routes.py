"""Fastest routes through the network at observed travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.functions.scalars import is_finite
from roadtime.session import cut_lineage


def link_costs(traversals: DataFrame, links: DataFrame) -> DataFrame:
    """(link_id, cost): the mean of a link's finite, non-negative travel times,
    or else its free-flow time. Links with neither are left out."""
    observed = (traversals.where(is_finite("travel_time") & (F.col("travel_time") >= 0))
                .groupBy("link_id").agg(F.avg("travel_time").alias("observed")))
    speed = F.when(~F.isnan("free_speed") & (F.col("free_speed") > 0), F.col("free_speed"))
    return (links.join(observed, "link_id", "left")
            .select("link_id", F.coalesce("observed", F.col("length") / speed).alias("cost")).where("cost is not null"))


def busiest_link(traversals: DataFrame, links: DataFrame) -> int | None:
    """The link of the network with the most traversal rows, ties to the smaller id."""
    rows = traversals.groupBy("link_id").agg(F.count("*").alias("n"))
    top = (links.select("link_id").join(rows, "link_id", "left")
           .orderBy(F.coalesce("n", F.lit(0)).desc(), "link_id").first())
    return top and top["link_id"]


def fastest_times(links: DataFrame, costs: DataFrame, origin: int, doublings: int = 3) -> DataFrame:
    """(origin_id, link_id, travel_time) of every other link reached from ``origin``.

    travel_time sums the costs of the links after the origin, the last one
    included. Steps between links are first joined with themselves
    ``doublings`` times, so that one step covers up to 2**doublings links; then
    the links whose time improved hand it on, until none improves. That
    takes a round for every 2**doublings links of the longest fastest route.
    """
    ends = links.select("link_id", F.col("to_node").alias("node"))
    steps = (ends.join(links.join(costs, "link_id").select(F.col("link_id").alias("next_id"), F.col("from_node").alias("node"), "cost"), "node")
             .where("link_id != next_id").select("link_id", "next_id", "cost"))
    for _ in range(doublings):
        steps = cut_lineage(steps)
        onward = steps.select(F.col("link_id").alias("next_id"), F.col("next_id").alias("last_id"), F.col("cost").alias("more"))
        longer = (steps.join(onward, "next_id").where("link_id != last_id")
                  .select("link_id", F.col("last_id").alias("next_id"), (F.col("cost") + F.col("more")).alias("cost")))
        steps = steps.unionByName(longer).groupBy("link_id", "next_id").agg(F.min("cost").alias("cost"))
    steps = cut_lineage(steps)
    best = (links.where(F.col("link_id") == origin)
            .select("link_id", F.lit(0.0).alias("travel_time"), F.lit(True).alias("improved")))
    while not best.where("improved").isEmpty():
        handed = (best.where("improved").join(steps, "link_id")
                  .select(F.col("next_id").alias("link_id"), (F.col("travel_time") + F.col("cost")).alias("travel_time")))
        best = cut_lineage(best.select("link_id", "travel_time", F.col("travel_time").alias("before"))
                           .unionByName(handed.withColumn("before", F.lit(None).cast("double")))
                           .groupBy("link_id").agg(F.min("travel_time").alias("travel_time"), F.min("before").alias("before"))
                           .select("link_id", "travel_time", (F.col("before").isNull() | (F.col("travel_time") < F.col("before"))).alias("improved")))
    return best.where(F.col("link_id") != origin).select(F.lit(origin).cast("long").alias("origin_id"), "link_id", "travel_time")

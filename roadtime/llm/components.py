"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: rows (node, component).

    ``links`` has two columns of node ids. Alternates two steps until nothing
    changes: every node hands its larger neighbours, then its smaller ones, to
    the smallest of them. Each component ends as a star around its smallest
    node, after a number of rounds that grows with the logarithm of its size.
    Links from a node to itself or with a null end are ignored.
    """
    a, b = links.columns
    edges = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    signature = None
    while True:
        count, digest = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if (count, digest) == signature:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        signature = (count, digest)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(least, "u")
        edges = cut_lineage(joined.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionByName(least.select("u", F.col("m").alias("v"))).distinct())

"""Scans of the four input tables.

All tables live as ``<name>.parquet`` in one folder given by the caller:

* ``road_links``        one row per directed link (may hold exact copies)
* ``link_traversals``   one row per vehicle crossing one link (the fact table)
* ``hourly_link_stats`` per-link hourly MIN/AVG/MAX summaries, every field text
* ``cohort_lines``      one link id per text line

Readers select only the named columns so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROAD_LINK_COLUMNS = (
    "link_id", "from_node", "to_node", "length", "capacity", "flow_capacity", "lanes", "free_speed",
)
LINK_ATTRIBUTES = ("length", "capacity", "flow_capacity", "lanes", "free_speed")
TRAVERSAL_COLUMNS = ("link_id", "vehicle_id", "travel_time", "enter_time", "leave_time")
HOURLY_COLUMNS = ("link", "hour", "length", "freespeed", "capacity", "stat", "volume", "traveltime")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_road_links(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """The road network. ``distinct`` keeps one row per link_id.

    Rows that share a link_id are exact copies, so one copy per id is kept
    with a single-key aggregate (partial aggregation, one shuffle on a long).
    """
    df = spark.read.parquet(table_path(tables_dir, "road_links")).select(*ROAD_LINK_COLUMNS)
    if distinct:
        df = df.dropDuplicates(["link_id"])
    return df


def read_traversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle traversals: link_id, vehicle_id, travel_time, enter_time, leave_time."""
    return spark.read.parquet(table_path(tables_dir, "link_traversals")).select(*TRAVERSAL_COLUMNS)


def read_hourly_stats(spark: SparkSession, path_or_dir: str, fmt: str = "parquet") -> DataFrame:
    """Hourly link statistics with every field kept as text.

    ``fmt='parquet'`` reads ``hourly_link_stats.parquet`` from a tables folder
    (or a Parquet path ending in ``.parquet``); ``fmt='csv'`` reads a CSV file
    or folder with a header row (gzip is decompressed by the reader). Either
    way every column is a string exactly as stored.
    """
    if fmt == "csv":
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path_or_dir))
    elif fmt == "parquet":
        path = path_or_dir if path_or_dir.endswith(".parquet") else table_path(path_or_dir, "hourly_link_stats")
        df = spark.read.parquet(path)
    else:
        raise ValueError(f"unknown hourly statistics format: {fmt!r}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in HOURLY_COLUMNS])


def read_cohort_lines(spark: SparkSession, path_or_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw cohort lines as one string column ``value``.

    ``fmt='parquet'`` reads ``cohort_lines.parquet`` from a tables folder (or a
    path ending in ``.parquet``); ``fmt='text'`` reads a plain text file, one
    line per row. A missing source raises an AnalysisException naming the path.
    """
    if fmt == "text":
        return spark.read.text(path_or_dir).select("value")
    if fmt != "parquet":
        raise ValueError(f"unknown cohort list format: {fmt!r}")
    path = path_or_dir if path_or_dir.endswith(".parquet") else table_path(path_or_dir, "cohort_lines")
    return spark.read.parquet(path).select(F.col("value").cast("string"))

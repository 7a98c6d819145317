"""Model cohorts: link-id lists, busy links, restriction and per-link caps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtime.functions.windows import has_window, window_index
from roadtime.session import written

_WHOLE = r"^[+-]?[0-9]+$"


def clean_line(col: str = "value"):
    """A text line with carriage returns and surrounding white space removed."""
    return F.regexp_replace(F.col(col), r"\r|^\s+|\s+$", "")


def parse_link_ids(lines: DataFrame, col: str = "value") -> DataFrame:
    """Distinct link ids from raw text lines, one id per line.

    Empty lines are skipped; any other line that is not a whole number makes
    the job fail with an error naming the line (raised inside the tasks, no
    extra pass over the data).
    """
    text = clean_line(col)
    checked = (lines.select(text.alias("line")).where(F.col("line") != "")
               .select(F.when(F.col("line").rlike(_WHOLE), F.col("line").cast("decimal(38,0)").cast("bigint"))
                       .otherwise(F.raise_error(F.concat(F.lit("cohort line is not a link id: "),
                                                         F.col("line")))).alias("link_id")))
    return checked.where(F.col("link_id").isNotNull()).distinct()


def busy_links(traversals: DataFrame, min_rows: int = 1000) -> DataFrame:
    """Links with strictly more than ``min_rows`` traversal rows (all rows count)."""
    return (traversals.groupBy("link_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > min_rows))


def restrict_to_links(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose link_id is among ``ids``, each kept once (left semi join)."""
    return df.join(ids.select("link_id"), "link_id", "left_semi")


def cap_per_link(df: DataFrame, n: int = 5000, order_col: str = "window_start") -> DataFrame:
    """At most n rows per link, the earliest ``order_col`` first.

    Only rows of links that have more than n are shuffled and sorted, link by
    link. ``df`` is read three times, so it should be stored.
    """
    over = written(df.groupBy(F.col("link_id").alias("_over")).agg(F.count("*").alias("_n")).where(F.col("_n") > n).select("_over"), "busy-links")
    is_over = df["link_id"].eqNullSafe(over["_over"])
    w = Window.partitionBy("link_id").orderBy(F.col(order_col).asc())
    capped = df.join(over, is_over, "left_semi").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
    return df.join(over, is_over, "left_anti").unionByName(capped)


def cohort_coverage(ids: DataFrame, links: DataFrame, traversals: DataFrame, seconds: int | float = 300) -> DataFrame:
    """For each cohort id: in_network, n_rows, n_windows and a status
    (missing, idle or ready). Traversals are restricted to the cohort before
    they are aggregated."""
    cohort_rows = restrict_to_links(traversals, ids)
    widx = F.when(has_window("leave_time"), window_index("leave_time", seconds))
    traffic = cohort_rows.groupBy("link_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                                 F.countDistinct(widx).alias("n_windows"))
    known = links.select("link_id").distinct().withColumn("in_network", F.lit(True))
    out = (ids.select("link_id").join(known, "link_id", "left").join(traffic, "link_id", "left")
           .select("link_id",
                   F.coalesce("in_network", F.lit(False)).alias("in_network"),
                   F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                   F.coalesce("n_windows", F.lit(0)).cast("bigint").alias("n_windows")))
    status = (F.when(~F.col("in_network"), "missing").when(F.col("n_windows") == 0, "idle").otherwise("ready"))
    return out.withColumn("status", status)

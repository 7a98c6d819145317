"""Data-quality operators: repeats, row validation, NULL audits, orphans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtime.functions.windows import has_time


REPEAT_CHUNK_ROWS = 100_000


def status_with_repeats(df: DataFrame, columns: Sequence[str], status: Column,
                        extra: DataFrame | None = None, extra_key: str | None = None) -> DataFrame:
    """One output row per input row: one copy of every distinct row gets
    ``status``, the other copies get 'repeat'. NULL equals NULL and NaN equals NaN.

    Copies are indistinguishable, so the table is reduced to distinct rows
    with their count in one partially aggregated shuffle; ``status`` is
    evaluated once per distinct row (after an optional left join of ``extra``
    on ``extra_key``). The n - 1 repeats of a row are then regenerated from
    chunk descriptors of at most REPEAT_CHUNK_ROWS rows each, spread by a
    round-robin repartition, so a group of copies holding a large share of
    the table is rebuilt by many tasks.
    """
    cols = list(columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    if extra is not None:
        counted = counted.join(extra, extra_key, "left")
    # Both branches read the count, so that Spark scans and shuffles the table once.
    own = counted.where(F.col("_n") > 0).select(*cols, status.alias("status"))
    chunk = F.lit(REPEAT_CHUNK_ROWS)
    descriptors = (counted.where(F.col("_n") > 1)
                   .select(*cols, (F.col("_n") - 1).alias("_r"))
                   .select(*cols, "_r", F.explode(F.sequence(F.lit(0).cast("long"),
                                                             F.floor((F.col("_r") - 1) / chunk))).alias("_c"))
                   .select(*cols, F.least(chunk, F.col("_r") - F.col("_c") * chunk).alias("_size")))
    spread = descriptors.repartition(df.sparkSession.sparkContext.defaultParallelism)
    repeats = spread.select(*cols, F.explode(F.array_repeat(F.lit("repeat"), F.col("_size").cast("int")))
                            .alias("status"))
    return own.unionByName(repeats)


def _bad_number(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(c)


def traversal_status(traversals: DataFrame, links: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Every traversal row with a status, the first failing check in this order:

    repeat (all but one copy of identical rows), null_link, null_time,
    reversed, bad_travel_time, inconsistent (travel_time off leave - enter by
    more than ``tolerance`` seconds), unknown_link, null_vehicle, else ok.
    """
    cols = ["link_id", "vehicle_id", "travel_time", "enter_time", "leave_time"]
    known = links.select("link_id").distinct().withColumn("_known", F.lit(True))
    tt, en, lv = F.col("travel_time"), F.col("enter_time"), F.col("leave_time")
    status = (F.when(F.col("link_id").isNull(), "null_link")
              .when(_bad_number("enter_time") | _bad_number("leave_time"), "null_time")
              .when(lv < en, "reversed")
              .when(_bad_number("travel_time") | (tt < 0), "bad_travel_time")
              .when(F.abs(tt - (lv - en)) > tolerance, "inconsistent")
              .when(F.col("_known").isNull(), "unknown_link")
              .when(F.col("vehicle_id").isNull(), "null_vehicle")
              .otherwise("ok"))
    return status_with_repeats(traversals.select(*cols), cols, status, known, "link_id")


def road_link_status(links: DataFrame) -> DataFrame:
    """Every network row with a status: repeat, missing_attribute, bad_value or ok."""
    cols = ["link_id", "from_node", "to_node", "length", "capacity", "flow_capacity", "lanes", "free_speed"]
    missing = _bad_number("capacity") | _bad_number("flow_capacity") | _bad_number("lanes") | _bad_number("free_speed")
    bad = (F.col("length").isNull() | (F.col("length") < 0) | (F.col("capacity") <= 0)
           | (F.col("lanes") <= 0) | (F.col("free_speed") <= 0))
    status = F.when(missing, "missing_attribute").when(bad, "bad_value").otherwise("ok")
    return status_with_repeats(links.select(*cols), cols, status)


def status_counts(validated: DataFrame) -> DataFrame:
    """Rows per status."""
    return validated.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))


def write_validated(validated: DataFrame, clean_path: str, quarantine_path: str, mode: str = "error") -> None:
    """Write 'ok' rows (without the status) to ``clean_path`` and all other rows,
    with their status, to ``quarantine_path``. The input is persisted once so
    both writes read the same rows."""
    validated = validated.persist()
    try:
        validated.where(F.col("status") == "ok").drop("status").write.mode(mode).parquet(clean_path)
        validated.where(F.col("status") != "ok").write.mode(mode).parquet(quarantine_path)
    finally:
        validated.unpersist()


def null_audit(df: DataFrame) -> DataFrame:
    """Rows with at least one NULL field and the names of their NULL columns in
    table order. NaN is not NULL."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns])
    return (df.where(F.greatest(*[F.col(c).isNull() for c in df.columns]))
            .select(*df.columns, F.array_compact(names).alias("null_columns")))


def orphan_links(traversals: DataFrame, links: DataFrame) -> DataFrame:
    """Links with traffic that the network does not know: rows and leave-time span.

    Traffic is aggregated per link before the anti join, so the join handles
    one row per link.
    """
    leave_ok = F.when(has_time("leave_time"), F.col("leave_time"))
    per_link = traversals.groupBy("link_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                                 F.min(leave_ok).alias("first_leave"),
                                                 F.max(leave_ok).alias("last_leave"))
    return per_link.join(links.select("link_id"), "link_id", "left_anti")

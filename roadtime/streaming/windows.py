"""Link-window and hourly aggregates kept up to date from batches or a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtime.functions.windows import has_window, window_index, window_start_end
from roadtime.streaming.store import PartitionedUpsertTable, stored_rows

DEFAULT_PARTITION_SECONDS = 3600
STORED = "link_id long, window_idx long, n_rows long, tt_sum double, tt_n long, tt_min double, tt_max double, part long"


def window_partials(rows: DataFrame, seconds: int | float, partition_seconds: int = DEFAULT_PARTITION_SECONDS,
                    ) -> DataFrame:
    """Per (link, window) partial sums of one batch: n_rows, tt_sum, tt_n, tt_min, tt_max."""
    grouped = (rows.where(has_window("leave_time"))
               .groupBy("link_id", window_index("leave_time", seconds).alias("window_idx"))
               .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("travel_time").alias("tt_sum"),
                    F.count("travel_time").alias("tt_n"), F.min("travel_time").alias("tt_min"),
                    F.max("travel_time").alias("tt_max")))
    return grouped.withColumn("part", F.floor(F.col("window_idx") * F.lit(seconds) / F.lit(partition_seconds)))


def _sum_partials(log: DataFrame) -> DataFrame:
    return (log.groupBy("part", "link_id", "window_idx")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("tt_sum").alias("tt_sum"),
                 F.sum("tt_n").alias("tt_n"), F.min("tt_min").alias("tt_min"), F.max("tt_max").alias("tt_max")))


def window_table(spark: SparkSession, path: str) -> PartitionedUpsertTable:
    return PartitionedUpsertTable(spark, path, _sum_partials, totals=True)


def upsert_window_batch(batch: DataFrame, table_path: str, batch_id: int, seconds: int | float = 300,
                        partition_seconds: int = DEFAULT_PARTITION_SECONDS) -> None:
    """Merge one batch of traversal rows into the stored window aggregate at
    ``table_path``, rewriting only the hour partitions whose windows it touches."""
    window_table(batch.sparkSession, table_path).apply(window_partials(batch, seconds, partition_seconds), batch_id)


def read_window_aggregate(spark: SparkSession, table_path: str, seconds: int | float = 300) -> DataFrame:
    """The stored aggregate: one row per link and non-empty window."""
    stored = stored_rows(spark, table_path, STORED)
    start, end = window_start_end("window_idx", seconds)
    return stored.select("link_id", start.alias("window_start"), end.alias("window_end"), "n_rows",
                         F.when(F.col("tt_n") > 0, F.col("tt_sum") / F.col("tt_n")).alias("travel_time"))


def read_hourly_profile(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored hourly profile: volume and min/avg/max travel time per link and hour."""
    stored = stored_rows(spark, table_path, STORED)
    return stored.select("link_id", F.col("window_idx").cast("int").alias("hour"),
                         F.col("n_rows").alias("volume"),
                         F.col("tt_min").alias("min_travel_time"),
                         F.when(F.col("tt_n") > 0, F.col("tt_sum") / F.col("tt_n")).alias("avg_travel_time"),
                         F.col("tt_max").alias("max_travel_time"))


def start_window_stream(stream: DataFrame, table_path: str, checkpoint_location: str, seconds: int | float = 300,
                        partition_seconds: int = DEFAULT_PARTITION_SECONDS, trigger: dict | None = None,
                        ) -> StreamingQuery:
    """Keep the link-window aggregate at ``table_path`` up to date from a
    stream of traversal rows. Progress lives in ``checkpoint_location``; each
    micro-batch is merged idempotently under its batch id, so a restart
    resumes without losing or double-counting rows, and windows changed by
    late rows are rewritten."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_window_batch(batch, table_path, batch_id, seconds, partition_seconds)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_location)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_hourly_stream(stream: DataFrame, table_path: str, checkpoint_location: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the hourly per-link profile at ``table_path`` up to date from a stream."""
    return start_window_stream(stream, table_path, checkpoint_location, 3600, 3600 * 6, trigger)

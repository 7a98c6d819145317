"""From traversal features to model rows: window aggregates, the training
table, repeatable splits and feature vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtime.functions.windows import has_time, has_window, window_index, window_start_end
from roadtime.schema import (
    DEFAULT_LEVELS,
    DEGREE_COLUMNS,
    DIRECTIONS,
    LINK_ATTRIBUTE_COLUMNS,
    STATS,
    feature_names,
    traffic_measures,
    window_stat_names,
)
from roadtime.session import cut_lineage, written

# Rows in a partition that a learner reads. Each partition sends its own histograms for every split of a tree.
PARTITION_ROWS = 150_000


def _measure_columns(levels: int, stats: int) -> list[Column]:
    """The 11 (for 5 levels) traffic measures of a traversal feature row, which
    has ``stats`` values per direction and level, the total first."""
    cols = [F.col("vehicles_on_road")]
    for d_idx, _ in enumerate(DIRECTIONS):
        for k in range(1, levels + 1):
            cols.append(F.col("neighbour_veh")[(d_idx * levels + (k - 1)) * stats])
    return [c.alias(n) for c, n in zip(cols, traffic_measures(levels))]


def window_aggregate(features: DataFrame, seconds: int | float = 300, levels: int = DEFAULT_LEVELS, totals_only: bool = False) -> DataFrame:
    """Per link and tumbling leave-time window: mean travel_time (the label) and
    min_, max_, avg_, mean_ and sum_ of every traffic measure. ``totals_only`` is
    as it was for the traversal features.

    One hash aggregate with partial aggregation; avg_ and mean_ are the same
    aggregate and Spark computes it once.
    """
    rows = features.where(has_window("leave_time")).select(
        "link_id", window_index("leave_time", seconds).alias("window_idx"), "travel_time", *_measure_columns(levels, 1 if totals_only else len(STATS)))
    aggs = [F.avg("travel_time").alias("travel_time")]
    for m in traffic_measures(levels):
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}"), F.avg(m).alias(f"avg_{m}"),
                 F.avg(m).alias(f"mean_{m}"), F.sum(m).alias(f"sum_{m}")]
    grouped = rows.groupBy("link_id", "window_idx").agg(*aggs)
    start, end = window_start_end("window_idx", seconds)
    return grouped.select("link_id", start.alias("window_start"), end.alias("window_end"), "travel_time",
                          *window_stat_names(levels))


def traffic_features(levels: int = DEFAULT_LEVELS) -> Column:
    """The window statistics of a window aggregate, the first features of a training row."""
    return F.array(*[F.col(c) for c in window_stat_names(levels)])


def link_features() -> Column:
    """The features that all training rows of a link share, from its metadata."""
    return F.concat(F.array(*[F.col(c).cast("double") for c in (*LINK_ATTRIBUTE_COLUMNS, *DEGREE_COLUMNS)]), F.col("neighbour_stats"))


def training_table(aggregate: DataFrame, metadata: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Window aggregates joined to link metadata (inner, one metadata row per
    link): keys, label, the ordered feature array and the flow ratios."""
    return (aggregate.join(metadata, "link_id", "inner")
            .select("link_id", "window_start", "window_end", "travel_time", F.concat(traffic_features(levels), link_features()).alias("features"),
                    "flow_capacity_out_in_ratio"))


def stored_by_link(rows: DataFrame, metadata: DataFrame, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """``rows`` of links in the network with their ``link_features``, stored for many passes.

    ``rows`` has link_id, window_start and any other columns. A link's features,
    by far the most of a training row, are stored once for each of its days, not with every
    window. Rows of a link are read one after the other, in order of time. The
    partitions follow from the rows alone, so that seeded sampling, which depends on
    them, gives the same model on every run and cluster.
    """
    rows = written(rows, "link-rows")
    partitions = max(8, -(-rows.count() // partition_rows))
    day = F.floor(F.unix_micros("window_start") / F.lit(86_400_000_000))
    entry = F.struct("window_start", *(c for c in rows.columns if c not in ("link_id", "window_start")))
    days = (rows.repartition(partitions, "link_id").groupBy("link_id", day.alias("day")).agg(F.array_sort(F.collect_list(entry)).alias("rows"))
            .join(metadata.select("link_id", link_features().alias("link_features")), "link_id"))
    return cut_lineage(days.sortWithinPartitions("link_id", "day")).select("link_id", "link_features", F.inline("rows"))


def labelled(training: DataFrame) -> DataFrame:
    """Rows whose label is neither NULL nor NaN: the rows models learn from."""
    return training.where(has_time("travel_time"))


def split_fraction(seed: int, *key_cols: str) -> Column:
    """A number in [0, 1) that depends only on the seed and the key values.

    It is the first 32 bits of the MD5 digest of ``seed|key|...`` (timestamps
    as microseconds since the epoch), so it is independent of partitioning
    and row order and reproducible outside Spark.
    """
    parts = [F.lit(str(seed))]
    for c in key_cols:
        col = F.col(c)
        parts.append(F.unix_micros(col).cast("string") if c.startswith("window") else col.cast("string"))
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def assign_split(df: DataFrame, seed: int = 41, test_share: float = 0.2,
                 keys: tuple[str, ...] = ("link_id", "window_start")) -> DataFrame:
    """Add ``side`` ('train' or 'test'); about ``test_share`` of rows go to test."""
    if not 0.0 <= test_share <= 1.0:
        raise ValueError("test_share must lie in [0, 1]")
    side = F.when(split_fraction(seed, *keys) < F.lit(test_share), "test").otherwise("train")
    return df.withColumn("side", side)


def checked_features(df: DataFrame, levels: int = DEFAULT_LEVELS, col: str = "features") -> Column:
    """The feature array, failing the job on a NULL or NaN value with an error
    naming the first such feature."""
    names = F.array(*[F.lit(n) for n in feature_names(levels)])
    bad_flags = F.transform(F.col(col), lambda x: x.isNull() | F.isnan(x))
    first_bad = F.array_position(bad_flags, True)
    return F.when(first_bad == 0, F.col(col)).otherwise(
        F.raise_error(F.concat(F.lit("NULL or NaN feature: "), F.element_at(names, first_bad.cast("int")))))


def feature_vectors(training: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Keys, label and the checked 366-value feature array."""
    return training.select("link_id", "window_start", "travel_time",
                           checked_features(training, levels).alias("features"))

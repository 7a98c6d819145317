"""Traffic feature jobs: occupancy, traversal features, window aggregates and
the training table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.functions.windows import duration_label, duration_seconds, window_index, window_start_end
from roadtime.operators import cohort as co
from roadtime.operators import network as nw
from roadtime.operators import occupancy as oc
from roadtime.operators import training as tn
from roadtime.schema import DEFAULT_LEVELS, DIRECTIONS, STATS, neighbour_vehicle_names
from roadtime.session import cut_lineage, new_folder, written
from roadtime.sources.conform import conform_traversals as conform_traversal_table
from roadtime.sources.conform import describe_columns
from roadtime.sources.sinks import write_parquet
from roadtime.sources.tables import read_cohort_lines, read_road_links, read_traversals

log = logging.getLogger(__name__)


def link_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each usable traversal, the other vehicles on its link when it entered."""
    return oc.link_occupancy(read_traversals(spark, tables_dir))


def occupancy_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak and mean own-link occupancy per link and hour of the simulated day."""
    return oc.occupancy_peaks(link_occupancy(spark, tables_dir))


def _stored_features(spark: SparkSession, tables_dir: str, levels: int, out_dir: str | None) -> DataFrame:
    neighbours = written(nw.link_neighbours(read_road_links(spark, tables_dir), levels), "link-neighbours")
    features = oc.traversal_features(read_traversals(spark, tables_dir), neighbours, levels)
    return spark.read.parquet(write_parquet(traversal_feature_columns(features, levels), out_dir or new_folder(spark, "traversal-features")))


def traversal_features_job(spark: SparkSession, tables_dir: str, levels: int = DEFAULT_LEVELS, out_dir: str | None = None) -> DataFrame:
    """Usable traversals with own-link occupancy and 60 neighbour occupancy
    statistics (the traversal feature table the trainers read). It is stored at
    ``out_dir``, or else in a new scratch folder, with one column per value."""
    stored = _stored_features(spark, tables_dir, levels, out_dir)
    return stored.select("link_id", "vehicle_id", "travel_time", "enter_time", "leave_time", "vehicles_on_road",
                         F.array(*neighbour_vehicle_names(levels)).alias("neighbour_veh"))


def neighbour_occupancy_long(spark: SparkSession, tables_dir: str, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """The neighbour occupancy statistics of every usable traversal with one
    row per direction and level, to look into the feature table."""
    neighbours = written(nw.link_neighbours(read_road_links(spark, tables_dir), levels), "link-neighbours")
    features = oc.traversal_features(read_traversals(spark, tables_dir), neighbours, levels)
    groups = F.array(*(F.struct(F.lit(d).alias("direction"), F.lit(k + 1).alias("level"),
                                F.slice("neighbour_veh", (i * levels + k) * len(STATS) + 1, len(STATS)).alias("stats"))
                       for i, d in enumerate(DIRECTIONS) for k in range(levels)))
    return (features.withColumn("g", F.explode(groups))
            .select("link_id", "vehicle_id", "travel_time", "enter_time", "leave_time", "g.direction", "g.level",
                    *(F.col("g.stats")[i].alias(name.lower()) for i, name in enumerate(STATS))))


def traversal_feature_columns(features: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """The traversal feature table with every named value as its own column (66 for 5 levels)."""
    named = [F.col("neighbour_veh")[i].alias(n) for i, n in enumerate(neighbour_vehicle_names(levels))]
    return features.select("link_id", "vehicle_id", "travel_time", "enter_time", "leave_time",
                           "vehicles_on_road", *named)


def _training_inputs(spark: SparkSession, tables_dir: str, window: int | str, levels: int,
                     probe_links: DataFrame | None = None):
    links = cut_lineage(read_road_links(spark, tables_dir))
    nbrs = written(nw.link_neighbours(links, levels), "link-neighbours")
    feats = oc.traversal_features(read_traversals(spark, tables_dir), nbrs, levels, probe_links=probe_links, totals_only=True, vehicles=False)
    agg = tn.window_aggregate(feats, duration_seconds(window), levels, totals_only=True)
    return links, nbrs, agg


def window_aggregate_job(spark: SparkSession, tables_dir: str, window: int | str = 300,
                         levels: int = DEFAULT_LEVELS, base_dir: str | None = None, replace: bool = False,
                         single_file: bool = False) -> DataFrame:
    """Per link and tumbling leave-time window: mean travel time and 55 window
    statistics of own and neighbour occupancy. :func:`write_window_aggregate`
    stores them under ``base_dir``, or else in a new scratch folder."""
    aggregate = _training_inputs(spark, tables_dir, window, levels)[2]
    base_dir = base_dir or new_folder(spark, "window-aggregate")
    return spark.read.parquet(write_window_aggregate(aggregate, base_dir, window, levels, replace, single_file))


def aggregate_folder_name(window: int | str = 300, levels: int = DEFAULT_LEVELS) -> str:
    """Folder name of a stored window aggregate, e.g. ``link_stats_5_aggregated_300s``."""
    return f"link_stats_{levels}_aggregated_{duration_label(window)}"


def write_window_aggregate(aggregate: DataFrame, base_dir: str, window: int | str = 300,
                           levels: int = DEFAULT_LEVELS, replace: bool = False, single_file: bool = False) -> str:
    """Store the window aggregate under ``base_dir/link_stats_<L>_aggregated_<D>``;
    an existing table is an error unless ``replace`` is asked for. ``single_file``
    is for readers that take one file; one task then writes all rows."""
    folder = f"{base_dir.rstrip('/')}/{aggregate_folder_name(window, levels)}"
    # The rows are stored first, since a single output task would otherwise compute them all alone.
    return write_parquet(cut_lineage(aggregate) if single_file else aggregate, folder, replace, 1 if single_file else None)


def training_parts(spark: SparkSession, tables_dir: str, window: int | str = 300, levels: int = DEFAULT_LEVELS) -> tuple[DataFrame, DataFrame]:
    """The window aggregates and the link metadata that training rows consist of."""
    links, nbrs, agg = _training_inputs(spark, tables_dir, window, levels)
    return agg, nw.link_metadata(links, levels, nbrs)


def training_rows(spark: SparkSession, tables_dir: str, window: int | str = 300, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Window aggregates joined to the link metadata: one training row per
    window of a link in the network, with the 366 ordered features."""
    return tn.training_table(*training_parts(spark, tables_dir, window, levels), levels)


def training_table_job(spark: SparkSession, tables_dir: str, window: int | str = 300, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """The training rows, stored once so that their number can be logged."""
    training = written(training_rows(spark, tables_dir, window, levels), "training-table")
    log.info("training table: %d rows", training.count())
    return training


def capped_link_rows(spark: SparkSession, tables_dir: str, n: int = 5000, window: int | str = 300) -> DataFrame:
    """At most n window rows per link, earliest first, to bound per-link work."""
    return co.cap_per_link(window_aggregate_job(spark, tables_dir, window), n)


def cohort_window_rows(spark: SparkSession, tables_dir: str, window: int | str = 300) -> DataFrame:
    """Window aggregate rows of the cohort's links only. The cohort limits the
    traversals whose features are computed; neighbour traffic still counts."""
    ids = co.parse_link_ids(read_cohort_lines(spark, tables_dir))
    agg = _training_inputs(spark, tables_dir, window, DEFAULT_LEVELS, ids)[2]
    return co.restrict_to_links(agg, ids)


def split_assignment(spark: SparkSession, tables_dir: str, seed: int = 41, test_share: float = 0.2) -> DataFrame:
    """The train or test side of every training row, repeatable from the seed."""
    start, _ = window_start_end(window_index("leave_time", 300), 300)
    windows = oc.usable_traversals(read_traversals(spark, tables_dir)).select("link_id", start.alias("window_start")).distinct()
    windows = windows.join(read_road_links(spark, tables_dir).select("link_id"), "link_id", "left_semi")
    return tn.assign_split(windows, seed, test_share).select("link_id", "window_start", "side")


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row's 366 ordered features beside its key and label."""
    return tn.feature_vectors(training_rows(spark, tables_dir))


def conform_traversals(spark: SparkSession, tables_dir: str, levels: int = DEFAULT_LEVELS, out_dir: str | None = None) -> DataFrame:
    """Cast the stored traversal feature table to its declared schema, store the
    conformed table at ``out_dir``, or else in a new scratch folder, and
    describe its columns."""
    conformed = conform_traversal_table(_stored_features(spark, tables_dir, levels, None), levels)
    path = write_parquet(conformed, out_dir or new_folder(spark, "conformed-traversals"))
    return describe_columns(spark, spark.read.parquet(path))

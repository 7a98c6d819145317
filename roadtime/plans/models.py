"""Model jobs: the network-wide travel-time models, the hourly models, with their held-out reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.functions.windows import duration_seconds
from roadtime.models import importances as im
from roadtime.models import learners as ln
from roadtime.operators import evaluation as ev
from roadtime.operators import hourly as hr
from roadtime.operators import network as nw
from roadtime.operators import occupancy as oc
from roadtime.operators import training as tn
from roadtime.plans.features import (
    traversal_feature_columns,
    training_parts,
    write_window_aggregate,
)
from roadtime.plans.network import metadata_columns
from roadtime.schema import DEFAULT_LEVELS, feature_names, neighbour_vehicle_names
from roadtime.session import cut_lineage, new_folder
from roadtime.sources.sinks import write_parquet
from roadtime.sources.tables import read_hourly_stats, read_road_links, read_traversals

log = logging.getLogger(__name__)

LABEL = "travel_time"
PREDICTION = "Predictedtravel_time"


def log_accuracy(name: str, scored: DataFrame, label: str = LABEL) -> None:
    """Log the accuracy of test predictions."""
    found = ev.regression_metrics(scored, label).first()
    log.info("%s, test rows: %s", name, ", ".join(f"{k} {v}" for k, v in found.asDict().items()))


def prepared_training(spark: SparkSession, tables_dir: str, seed: int = 41, test_share: float = 0.2,
                      window: int | str = 300, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Labelled training rows with their split side and feature vector, stored
    for the many passes that the learners make."""
    return prepared_rows(*training_parts(spark, tables_dir, window, levels), seed, test_share, levels)


def prepared_rows(aggregate: DataFrame, metadata: DataFrame, seed: int = 41, test_share: float = 0.2, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """As :func:`prepared_training`, from window aggregates and link metadata."""
    windows = tn.labelled(aggregate).select("link_id", "window_start", "window_end", LABEL, tn.traffic_features(levels).alias("features"))
    rows = tn.stored_by_link(windows, metadata).withColumn("features", F.concat("features", "link_features")).drop("link_features")
    return ln.with_vector(tn.assign_split(rows, seed, test_share))


def _fit_predict(prepared: DataFrame, estimator) -> tuple[object, DataFrame]:
    model = ln.fit_on_vectors(prepared.where(F.col("side") == "train"), estimator)
    scored = model.transform(prepared.where(F.col("side") == "test"))
    log_accuracy("network model", scored)
    return model, ev.add_errors(scored).select(*ev.SCORED_COLUMNS)


def _boosted(prepared: DataFrame, preset: ln.BoostedTrees) -> tuple[object, DataFrame]:
    return _fit_predict(prepared, preset.estimator("features_vec", LABEL, PREDICTION))


def network_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole network-wide run, its tables stored in a new scratch folder:
    held-out predictions of the boosted model (20 rounds, depth 5, 32 bins,
    step 0.1) trained on about 80% of link windows. The report of the run is stored
    beside the tables and logged; see :func:`run_network_job`."""
    return run_network_job(spark, tables_dir, new_folder(spark, "network")).scored


def network_error_report_job(spark: SparkSession, tables_dir: str, window: int | str = 300, k: int = 10, out_dir: str | None = None,
                             single_file: bool = False) -> DataFrame:
    """The k worst, best, most over- and most under-predicted test windows of the
    network-wide model, each with the 366 features that the model saw."""
    return run_network_job(spark, tables_dir, out_dir or new_folder(spark, "network"), window, k=k, single_file=single_file).errors


def _network_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _boosted(prepared_training(spark, tables_dir), ln.NETWORK_BOOSTED)[1]


def network_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named positive tree importances of the network-wide model, largest first."""
    model, _ = _boosted(prepared_training(spark, tables_dir), ln.NETWORK_BOOSTED)
    return im.tree_importances(spark, ln.last_stage(model), feature_names())


def fine_boosted_network_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the finer boosted preset on the same split."""
    return _boosted(prepared_training(spark, tables_dir), ln.FINE_BOOSTED)[1]


def gain_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total split gain (squared-error reduction) per feature of the finer model."""
    model, _ = _boosted(prepared_training(spark, tables_dir), ln.FINE_BOOSTED)
    return im.split_importances(spark, ln.last_stage(model), feature_names(), "gain")


def split_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of splits per feature of the finer model."""
    model, _ = _boosted(prepared_training(spark, tables_dir), ln.FINE_BOOSTED)
    return im.split_importances(spark, ln.last_stage(model), feature_names(), "split")


def network_linear_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of the 366 network features (non-zero ones) and the intercept."""
    model, _ = _fit_predict(prepared_training(spark, tables_dir),
                            ln.linear_estimator("features_vec", LABEL, PREDICTION))
    return im.coefficients(spark, ln.last_stage(model), feature_names(), nonzero_only=True)


def network_metrics_by_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the network-wide model per link."""
    return ev.regression_metrics(_network_predictions(spark, tables_dir), by=["link_id"])


def network_error_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the network-wide model per hour of window start."""
    scored = _network_predictions(spark, tables_dir).withColumn(
        "hour", F.floor(F.unix_micros("window_start") / F.lit(3_600_000_000)).cast("int"))
    return ev.regression_metrics(scored, by=["hour"])


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test metrics of the training-mean baseline, the linear model and both
    boosted presets on one split."""
    prepared = prepared_training(spark, tables_dir)
    train_mean = prepared.where(F.col("side") == "train").agg(F.avg(LABEL)).first()[0]
    mean_scored = prepared.where(F.col("side") == "test").withColumn(PREDICTION, F.lit(train_mean).cast("double"))
    parts = [ev.regression_metrics(mean_scored).withColumn("model", F.lit("mean"))]
    for name, estimator in (("linear", ln.linear_estimator("features_vec", LABEL, PREDICTION)),
                            ("boosted", ln.NETWORK_BOOSTED.estimator("features_vec", LABEL, PREDICTION)),
                            ("fine_boosted", ln.FINE_BOOSTED.estimator("features_vec", LABEL, PREDICTION))):
        _, scored = _fit_predict(prepared, estimator)
        parts.append(ev.regression_metrics(scored).withColumn("model", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "n", "rmse", "mse", "mae", "r2")


@dataclass
class NetworkModelReport:
    """Everything the network-wide training run reports."""
    row_count: int
    scored: DataFrame
    metrics: DataFrame
    worst: DataFrame
    best: DataFrame
    most_overpredicted: DataFrame
    most_underpredicted: DataFrame
    importances: DataFrame
    errors: DataFrame
    aggregate_path: str


def run_network_job(spark: SparkSession, tables_dir: str, out_dir: str, window: int | str = 300,
                    replace: bool = False, k: int = 10, single_file: bool = False) -> NetworkModelReport:
    """The whole network-wide run: build and store the link metadata, the
    traversal features and the window aggregate, join them into the training
    table, train on about 80%, and report the held-out accuracy, the k worst,
    best, most over- and most under-predicted windows and the importances.

    The report is stored too, in ``report/errors`` (the rankings, with all
    features), ``report/importances``, ``report/metrics`` and ``report/preview`` (50
    test windows). Row count, accuracy and largest importances are logged.
    ``single_file`` stores the window aggregate as one file."""
    base = out_dir.rstrip("/")
    links = cut_lineage(read_road_links(spark, tables_dir))
    neighbours = cut_lineage(nw.link_neighbours(links))
    metadata = cut_lineage(nw.link_metadata(links, neighbours=neighbours))
    write_parquet(metadata_columns(metadata), f"{base}/link_metadata", replace)
    features = oc.traversal_features(read_traversals(spark, tables_dir), neighbours)
    features = spark.read.parquet(write_parquet(traversal_feature_columns(features), f"{base}/traversal_features", replace))
    aggregate = tn.window_aggregate(features.withColumn("neighbour_veh", F.array(*neighbour_vehicle_names())), duration_seconds(window))
    agg_path = write_window_aggregate(aggregate, base, window, replace=replace, single_file=single_file)
    aggregate = spark.read.parquet(agg_path)
    training = tn.training_table(aggregate, metadata)
    row_count = training.count()
    log.info("training table: %d rows", row_count)
    model, scored = _boosted(prepared_rows(aggregate, metadata), ln.NETWORK_BOOSTED)
    scored = cut_lineage(scored)

    def reported(table: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_parquet(table, f"{base}/report/{name}", replace))

    errors = reported(ev.error_report(ev.error_rankings(scored, k), training), "errors")
    importances = reported(im.tree_importances(spark, ln.last_stage(model), feature_names()), "importances").orderBy(F.desc("importance"), "feature")
    reported(ev.preview(scored), "preview")
    log.info("largest importances: %s", ", ".join(f"{r.feature} {r.importance:.4f}" for r in importances.limit(k).collect()))
    worst, best, over, under = (errors.where(F.col("ranking") == name).select("rank", *ev.SCORED_COLUMNS).orderBy("rank")
                                for name in ("worst", "best", "overpredicted", "underpredicted"))
    return NetworkModelReport(row_count=row_count, scored=scored, metrics=reported(ev.regression_metrics(scored), "metrics"), worst=worst, best=best,
                              most_overpredicted=over, most_underpredicted=under, importances=importances, errors=errors, aggregate_path=agg_path)


# Hourly models ---------------------------------------------------------------

HOURLY_FEATURES = ["hour", "length", "freespeed", "capacity", "volume"]
HOURLY_LABEL = "traveltime"


@dataclass
class HourlyRows:
    rows: DataFrame
    left_out: DataFrame


def hourly_model_rows(spark: SparkSession, tables_dir: str, seed: int = 11, test_share: float = 0.2) -> HourlyRows:
    """Typed hourly average rows with all six values present, split by a seeded
    hash of the row's values (copies land on the same side), and the number
    of rows left out for a NULL or NaN value."""
    typed = hr.hourly_averages_typed(read_hourly_stats(spark, tables_dir))
    cols = HOURLY_FEATURES + [HOURLY_LABEL]
    complete = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        complete = ok if complete is None else complete & ok
    typed = typed.withColumn("_complete", complete)
    left_out = typed.agg(F.sum(F.when(~F.col("_complete"), 1).otherwise(0)).cast("bigint").alias("left_out"))
    rows = typed.where(F.col("_complete")).drop("_complete").withColumn("hour", F.col("hour").cast("double"))
    rows = rows.withColumn("side", F.when(tn.split_fraction(seed, *cols) < F.lit(test_share), "test")
                           .otherwise("train"))
    return HourlyRows(cut_lineage(ln.stable_layout(rows, cols)), left_out)


def _hourly_fit(spark: SparkSession, tables_dir: str, estimator, normalize: bool = False):
    data = hourly_model_rows(spark, tables_dir)
    pipeline = ln.column_pipeline(HOURLY_FEATURES, estimator, normalize)
    model = pipeline.fit(data.rows.where(F.col("side") == "train"))
    scored = model.transform(data.rows.where(F.col("side") == "test"))
    log_accuracy("hourly model", scored, HOURLY_LABEL)
    log.info("hourly rows left out for a missing value: %s", data.left_out.first()["left_out"])
    return model, scored, data


def _hourly_linear():
    return ln.linear_estimator("features_vec", HOURLY_LABEL, f"Predicted{HOURLY_LABEL}")


def hourly_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of the three hourly models and of the training mean on one split."""
    rows = hourly_model_rows(spark, tables_dir).rows
    train, test = rows.where("side = 'train'"), rows.where("side = 'test'")
    prediction = f"Predicted{HOURLY_LABEL}"
    scored = {"mean": test.join(F.broadcast(train.agg(F.avg(HOURLY_LABEL).alias(prediction))))}
    boosted = ln.HOURLY_BOOSTED.estimator("features_vec", HOURLY_LABEL, prediction)
    for name, estimator, normalize in (("linear", _hourly_linear(), False), ("normalized", _hourly_linear(), True), ("boosted", boosted, False)):
        scored[name] = ln.column_pipeline(HOURLY_FEATURES, estimator, normalize).fit(train).transform(test)
    reports = [ev.regression_metrics(s, HOURLY_LABEL).select(F.lit(name).alias("model"), "n", "rmse", "mse", "mae", "r2") for name, s in scored.items()]
    return reduce(DataFrame.unionByName, reports)


def hourly_linear_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear model of hourly average travel time on hour, length, free speed,
    capacity and volume: its coefficients and intercept."""
    model, _, _ = _hourly_fit(spark, tables_dir, _hourly_linear())
    return im.coefficients(spark, ln.last_stage(model), HOURLY_FEATURES)


def hourly_linear_report(spark: SparkSession, tables_dir: str, normalize: bool = False) -> dict:
    """Rows left out, test predictions (Predictedtraveltime) and test RMSE of the hourly linear model."""
    model, scored, data = _hourly_fit(spark, tables_dir, _hourly_linear(), normalize)
    metrics = ev.regression_metrics(scored, HOURLY_LABEL)
    return {"left_out": data.left_out, "scored": scored, "metrics": metrics,
            "coefficients": im.coefficients(spark, ln.last_stage(model), HOURLY_FEATURES)}


def hourly_boosted_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree model of hourly average travel time: importances of the
    five features in feature order."""
    estimator = ln.HOURLY_BOOSTED.estimator("features_vec", HOURLY_LABEL, f"Predicted{HOURLY_LABEL}")
    model, _, _ = _hourly_fit(spark, tables_dir, estimator)
    return im.tree_importances(spark, ln.last_stage(model), HOURLY_FEATURES, positive_only=False)


def normalized_hourly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly linear model on feature vectors scaled to unit length."""
    model, _, _ = _hourly_fit(spark, tables_dir, _hourly_linear(), normalize=True)
    return im.coefficients(spark, ln.last_stage(model), HOURLY_FEATURES)

"""Jobs whose results are not fixed row for row, checked against brute force
or against the laws and quality bounds they promise."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtime.plans import features, models, quality, traffic
from roadtime.sources.tables import read_traversals


def test_quantiles_are_values_within_rank_error(spark, sf_medium):
    got = {r.link_id: r for r in quality.approx_travel_time_quantiles(spark, sf_medium).collect()}
    pdf = read_traversals(spark, sf_medium).toPandas()
    pdf = pdf[pdf.travel_time.notna() & ~np.isnan(pdf.travel_time.astype(float))]
    for link, grp in pdf.groupby("link_id"):
        vals = np.sort(grp.travel_time.to_numpy(dtype=float))
        n = len(vals)
        row = got[link]
        assert row.n_rows == n and row.p50 <= row.p90 <= row.p95
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.95, row.p95)):
            positions = np.flatnonzero(vals == v) + 1
            assert len(positions) > 0
            assert np.min(np.abs(positions - q * n)) <= 0.01 * n + 1


def test_distinct_vehicles_within_five_percent(spark, sf_medium):
    got = quality.approx_distinct_vehicles(spark, sf_medium)
    exact = (read_traversals(spark, sf_medium).where(F.col("leave_time").isNotNull() & ~F.isnan("leave_time"))
             .groupBy("link_id", F.floor(F.col("leave_time") / 3600).cast("int").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("vehicle_id").alias("d")))
    rows = got.join(exact, ["link_id", "hour"], "full").collect()
    assert all(r.n_rows == r.n for r in rows)
    assert all(abs(r.n_vehicles - r.d) <= math.ceil(0.05 * r.d) for r in rows)


def test_preview_rows_come_from_the_scored_windows(spark, sf_medium):
    preview = traffic.scored_preview(spark, sf_medium, 50)
    full = traffic.freeflow_errors(spark, sf_medium)
    assert preview.count() == 50
    assert preview.exceptAll(full).count() == 0


def test_single_link_rows_equal_a_filter(spark, sf_medium):
    got = quality.single_link_rows(spark, sf_medium, " 71\r")
    want = read_traversals(spark, sf_medium).where("link_id = 71")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_window_rows_laws(spark, sf_small):
    agg = features.window_aggregate_job(spark, sf_small)
    occ = features.link_occupancy(spark, sf_small)
    assert agg.agg(F.sum("sum_vehicles_on_road")).first()[0] == pytest.approx(
        occ.where(F.col("leave_time").isNotNull()).agg(F.sum("vehicles_on_road")).first()[0])
    capped = features.capped_link_rows(spark, sf_small, n=3)
    per_link = {r.link_id: r[1] for r in agg.groupBy("link_id").count().collect()}
    kept = {r.link_id: r[1] for r in capped.groupBy("link_id").count().collect()}
    assert kept == {k: min(3, v) for k, v in per_link.items()}
    training = features.training_table_job(spark, sf_small)
    vectors = features.feature_vectors(spark, sf_small)
    assert training.select("link_id", "window_start", "travel_time", "features").exceptAll(vectors).count() == 0
    assert all(len(r.features) == 366 for r in vectors.select("features").collect())


def test_multi_duration_row_totals_agree(spark, sf_medium):
    df = traffic.multi_duration_window_aggregate(spark, sf_medium)
    totals = df.groupBy("duration_s", "link_id").agg(F.sum("n_rows").alias("n"))
    spread = totals.groupBy("link_id").agg(F.countDistinct("n").alias("k"))
    assert spread.where("k > 1").count() == 0


def _mean_baseline_rmse(scored, train_mean):
    return scored.select(F.sqrt(F.avg((F.col("travel_time") - F.lit(train_mean)) ** 2))).first()[0]


def test_network_model_beats_the_training_mean(spark, sf_small):
    prepared = models.prepared_training(spark, sf_small)
    train_mean = prepared.where("side = 'train'").agg(F.avg("travel_time")).first()[0]
    scored = models.network_model_job(spark, sf_small)
    n_test, n_all = scored.count(), prepared.count()
    assert 0.1 < n_test / n_all < 0.3
    rmse = scored.select(F.sqrt(F.avg((F.col("travel_time") - F.col("Predictedtravel_time")) ** 2))).first()[0]
    assert rmse < _mean_baseline_rmse(scored, train_mean)
    imp = models.network_importances(spark, sf_small)
    assert imp.agg(F.sum("importance")).first()[0] == pytest.approx(1.0)


def test_hourly_models_beat_the_training_mean(spark, sf_small):
    report = models.hourly_linear_report(spark, sf_small)
    rows = models.hourly_model_rows(spark, sf_small).rows
    train_mean = rows.where("side = 'train'").agg(F.avg("traveltime")).first()[0]
    test = report["scored"]
    base = test.select(F.sqrt(F.avg((F.col("traveltime") - F.lit(train_mean)) ** 2))).first()[0]
    assert report["metrics"].first().rmse < base
    assert report["left_out"].first()[0] >= 0
    imp = {r.feature: r.importance for r in models.hourly_boosted_model_job(spark, sf_small).collect()}
    assert list(imp) == ["hour", "length", "freespeed", "capacity", "volume"]
    assert sum(imp.values()) == pytest.approx(1.0) and min(imp.values()) >= 0

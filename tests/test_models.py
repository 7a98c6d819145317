import os

import numpy as np
import pytest
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import functions as F


@pytest.fixture()
def planted(spark):
    # Planted model: label = 2a + 3b + 5 with a constant third feature.
    rows = [(float(i % 10), float(i % 7), 1.0, 2.0 * (i % 10) + 3.0 * (i % 7) + 5.0) for i in range(200)]
    return spark.createDataFrame(rows, "a double, b double, c double, y double")


def test_unit_length_scaling(spark):
    df = spark.createDataFrame([(3.0, 4.0), (0.0, 0.0)], "x double, y double")
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="v").transform(df)
    out = [r.n.toArray().tolist() for r in Normalizer(inputCol="v", outputCol="n", p=2.0).transform(vec).collect()]
    assert out[0] == pytest.approx([0.6, 0.8]) and out[1] == [0.0, 0.0]


def test_model_jobs_on_small_tables(spark, sf_small):
    from roadtime.plans import models
    scored = models.network_model_job(spark, sf_small)
    assert scored.columns == ["link_id", "window_start", "window_end", "travel_time", "Predictedtravel_time",
                              "absErr", "percentErr"]
    assert scored.where(F.col("Predictedtravel_time").isNull()).count() == 0


def test_whole_network_run_stores_its_tables(spark, sf_small, scratch_dir, caplog):
    from roadtime.plans import models
    out = f"{scratch_dir}/run"
    with caplog.at_level("INFO", "roadtime"):
        report = models.run_network_job(spark, sf_small, out, single_file=True)
    assert report.aggregate_path.endswith("link_stats_5_aggregated_300s")
    assert len(spark.read.parquet(f"{out}/link_metadata").columns) == 1 + 5 + 6 + 300 + 5
    assert len(spark.read.parquet(f"{out}/traversal_features").columns) == 66
    assert spark.read.parquet(report.aggregate_path).count() >= report.row_count > 0
    m = report.metrics.first()
    assert m.n == report.scored.count() and m.rmse ** 2 == pytest.approx(m.mse)
    assert report.worst.count() == min(10, m.n)
    assert report.importances.agg(F.sum("importance")).first()[0] == pytest.approx(1.0)
    assert f"training table: {report.row_count} rows" in caplog.messages
    assert any(m.startswith("largest importances: ") for m in caplog.messages)
    assert len([f for f in os.listdir(report.aggregate_path) if f.startswith("part-")]) == 1
    assert spark.read.parquet(f"{out}/report/preview").count() == min(50, m.n)
    errors = {}
    for r in spark.read.parquet(f"{out}/report/errors").orderBy("ranking", "rank").collect():
        assert len(r.features) == 366 and r.absErr == pytest.approx(abs(r.travel_time - r.Predictedtravel_time))
        errors.setdefault(r.ranking, []).append((r.link_id, r.window_start))
    scored = report.scored.collect()
    orders = {"worst": lambda r: -r.absErr, "best": lambda r: r.absErr, "overpredicted": lambda r: -np.inf if r.percentErr is None else r.percentErr,
              "underpredicted": lambda r: np.inf if r.percentErr is None else -r.percentErr}
    assert errors == {name: [(r.link_id, r.window_start) for r in sorted(scored, key=lambda r: (order(r), r.link_id, r.window_start))[:10]] for name, order in orders.items()}
    with pytest.raises(FileExistsError):
        models.run_network_job(spark, sf_small, out)


def test_r2_is_null_for_equal_labels(spark):
    rows = spark.createDataFrame([(0.1, 0.3)] * 161, "travel_time double, Predictedtravel_time double")
    from roadtime.operators.evaluation import regression_metrics
    assert regression_metrics(rows).first().r2 is None


def test_linear_fit_reaches_the_minimum_with_dependent_features(spark):
    from roadtime.models import learners
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) * [1, 50, 2000]
    x = np.column_stack([x, x[:, 0] + x[:, 1]])
    y = x @ [1.0, 0.2, 0.003, 0.5] + rng.normal(size=200)
    rows = learners.with_vector(spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "features array<double>, y double"))
    model = learners.fit_on_vectors(rows, learners.linear_estimator("features_vec", "y", "p"))
    error = model.transform(rows).agg(F.sum((F.col("p") - F.col("y")) ** 2)).first()[0]
    full = np.column_stack([x, np.ones(200)])
    least = np.sum((full @ np.linalg.lstsq(full, y, rcond=None)[0] - y) ** 2)
    assert error == pytest.approx(least, rel=1e-4)

import datetime as dt
from pyspark.sql import functions as F

from roadtime.plans import features, models


def rmse(rows, prediction):
    return rows.agg(F.sqrt(F.avg((F.col("travel_time") - prediction) ** 2))).first()[0]


def test_hourly_models_beat_the_mean(spark, sf_small):
    report = {r.model: r for r in models.hourly_model_comparison(spark, sf_small).collect()}
    assert len({r.n for r in report.values()}) == 1 and report["mean"].r2 <= 0
    assert all(report[name].rmse < report["mean"].rmse for name in ("linear", "normalized", "boosted"))


def test_long_occupancy_holds_the_values_of_the_feature_table(spark, sf_small):
    key = ["link_id", "vehicle_id", "travel_time", "enter_time", "leave_time"]
    wide = features.traversal_features_job(spark, sf_small)
    long = features.neighbour_occupancy_long(spark, sf_small)
    entry = F.struct(F.col("direction") != "OutLinks", "level", F.array("total", "min", "max", "median", "avg", "std").alias("stats"))
    again = long.groupBy(*key).agg(F.array_sort(F.collect_list(entry)).alias("e")).select(*key, F.flatten("e.stats").alias("neighbour_veh"))
    wide = wide.select(*key, "neighbour_veh")
    assert again.count() == wide.count() and again.exceptAll(wide).count() == 0

import datetime as dt

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from roadtime.operators import training as tn
from roadtime.plans import features, models
from roadtime.schema import feature_names, window_stat_names
from roadtime.session import written


def test_split_is_repeatable_and_near_share(spark):
    t0 = dt.datetime(1970, 1, 1)
    rows = [(i % 97, t0 + dt.timedelta(seconds=300 * (i // 97))) for i in range(20000)]
    df = spark.createDataFrame(rows, "link_id bigint, window_start timestamp")
    a = tn.assign_split(df, 41).where(F.col("side") == "test")
    share = a.count() / 20000
    assert 0.19 <= share <= 0.21
    b = tn.assign_split(df.repartition(7).orderBy(F.rand(3)), 41).where(F.col("side") == "test")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = tn.assign_split(df, 42).where(F.col("side") == "test")
    assert a.exceptAll(c).count() > 0


def test_feature_check_names_the_column(spark):
    good = [float(i) for i in range(366)]
    bad = list(good)
    bad[55] = float("nan")
    t0 = dt.datetime(1970, 1, 1)
    df = spark.createDataFrame([(1, t0, 1.0, good)], "link_id bigint, window_start timestamp, travel_time double, "
                                                     "features array<double>")
    assert tn.feature_vectors(df).count() == 1
    df_bad = spark.createDataFrame([(1, t0, 1.0, bad)], df.schema)
    with pytest.raises(Exception, match="length"):
        tn.feature_vectors(df_bad).collect()


def test_window_aggregate_sums_add_up(spark):
    rows = [(1, "a", 10.0, 0.0, 10.0, 2.0, [1.0] * 60), (1, "b", 20.0, 50.0, 70.0, 3.0, [2.0] * 60),
            (1, "c", None, 290.0, 310.0, 1.0, [0.0] * 60), (2, "d", 5.0, 0.0, 5.0, 0.0, [4.0] * 60)]
    df = spark.createDataFrame(rows, "link_id bigint, vehicle_id string, travel_time double, enter_time double, "
                                     "leave_time double, vehicles_on_road double, neighbour_veh array<double>")
    agg = tn.window_aggregate(df, 300)
    assert agg.columns[4:] == window_stat_names(5)
    assert agg.agg(F.sum("sum_vehicles_on_road")).first()[0] == 6.0
    first = agg.where("link_id = 1").orderBy("window_start").first()
    assert first.travel_time == 15.0 and first.min_vehicles_on_road == 2.0 and first.sum_L1_TotalVeh_OutLinks == 3.0
    assert first.avg_vehicles_on_road == first.mean_vehicles_on_road == 2.5


def test_feature_order():
    names = feature_names(5)
    assert len(names) == 366
    assert (names[0], names[55], names[66], names[365]) == (
        "min_vehicles_on_road", "length", "L1_TotalLength_OutLinks", "L5_StdFreeSpeed_InLinks")


def test_rows_of_a_link_are_stored_together_with_its_features_once(spark, sf_small):
    aggregate, metadata = (written(part) for part in features.training_parts(spark, sf_small))
    prepared = models.prepared_rows(aggregate, metadata)
    places = prepared.select("link_id", F.spark_partition_id().alias("place")).distinct()
    assert places.count() == places.select("link_id").distinct().count() > 8
    direct = tn.feature_vectors(tn.labelled(tn.training_table(aggregate, metadata)))
    again = prepared.select("link_id", "window_start", "travel_time", vector_to_array("features_vec").alias("features"))
    assert again.exceptAll(direct).count() == 0 and again.count() == direct.count() > 0

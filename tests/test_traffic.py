import pytest
from pyspark.sql import functions as F

from roadtime.operators import evaluation as ev
from roadtime.operators import traffic as tr
from roadtime.operators.network import fill_zero

TRAV = "link_id bigint, vehicle_id string, travel_time double, enter_time double, leave_time double"
LINKS = ("link_id bigint, from_node bigint, to_node bigint, length double, capacity double, "
         "flow_capacity double, lanes double, free_speed double")


def test_window_means_drop_null_times(spark):
    rows = [(1, "a", 10.0, -10.0, 0.0), (1, "b", 20.0, 79.999, 99.999), (1, "c", 30.0, 70.0, 100.0),
            (2, "d", 5.0, -6.0, -1.0), (2, "e", 7.0, 1.0, None), (2, "f", None, 0.0, float("nan"))]
    df = tr.link_window_counts(spark.createDataFrame(rows, TRAV), 100)
    got = sorted((r.link_id, r.n_rows, r.travel_time) for r in df.collect())
    assert got == [(1, 1, 30.0), (1, 2, 15.0), (2, 1, 5.0)]
    starts = sorted(r[0] for r in df.select(F.unix_micros("window_start") / 10**6).collect())
    assert starts == [-100, 0, 100]


def test_fill_zero_keeps_infinity(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (2.0,)], "x double")
    assert [r[0] for r in df.select(fill_zero(F.col("x"))).collect()] == [0.0, 0.0, float("inf"), 2.0]


def test_metrics_of_a_worked_example(spark):
    df = spark.createDataFrame([(1, 10.0, 8.0), (1, 20.0, 23.0), (1, 0.0, 1.0), (1, 30.0, 30.0)],
                               "link_id bigint, travel_time double, Predictedtravel_time double")
    m = ev.regression_metrics(df).first()
    assert m.n == 4 and m.mse == pytest.approx(3.5) and m.rmse == pytest.approx(1.870829, rel=1e-6)
    assert m.mae == pytest.approx(1.5) and m.r2 == pytest.approx(0.972)
    assert m.rmse ** 2 == pytest.approx(m.mse)


def test_metrics_degenerate_cases(spark):
    empty = spark.createDataFrame([], "travel_time double, Predictedtravel_time double")
    m = ev.regression_metrics(empty).first()
    assert m.n == 0 and m.rmse is None and m.r2 is None
    flat = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "travel_time double, Predictedtravel_time double")
    m = ev.regression_metrics(flat).first()
    assert m.r2 is None and m.mse == pytest.approx(1.0)


def test_rankings_order_and_ties(spark):
    import datetime as dt
    t0 = dt.datetime(1970, 1, 1)
    rows = [(2, t0, t0, 10.0, 8.0), (1, t0, t0, 20.0, 23.0), (1, t0 + dt.timedelta(minutes=5), t0, 0.0, 1.0),
            (3, t0, t0, 30.0, 30.0), (0, t0, t0, 12.0, 10.0)]
    df = ev.add_errors(spark.createDataFrame(
        rows, "link_id bigint, window_start timestamp, window_end timestamp, travel_time double, "
              "Predictedtravel_time double"))
    worst = [(r["rank"], r.link_id) for r in ev.worst_predictions(df, 3).collect()]
    assert worst == [(1, 1), (2, 0), (3, 2)]
    over = [r.link_id for r in ev.most_overpredicted(df, 10).collect()]
    assert over[0] == 1 and over[1] == 1 and len(over) == 5
    under = [r.percentErr for r in ev.most_underpredicted(df, 10).collect()]
    assert under[0] == pytest.approx(20.0) and under[-1] is None
    assert ev.best_predictions(df, 1).first().link_id == 3


def test_freeflow_requires_positive_speed(spark):
    links = spark.createDataFrame([(1, 1, 2, 100.0, 1.0, 1.0, 1.0, 10.0), (2, 2, 3, 100.0, 1.0, 1.0, 1.0, 0.0),
                                   (3, 3, 4, None, 1.0, 1.0, 1.0, 5.0),
                                   (4, 4, 5, 100.0, 1.0, 1.0, 1.0, float("nan"))], LINKS)
    assert [r.link_id for r in tr.freeflow_times(links).collect()] == [1]


def test_window_counts_do_not_depend_on_partitioning(spark, sf_small):
    from roadtime.sources.tables import read_traversals
    t = read_traversals(spark, sf_small)
    a = tr.link_window_counts(t.repartition(1), 300)
    b = tr.link_window_counts(t.repartition(13, "vehicle_id").sortWithinPartitions(F.rand(5)), 300)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    total = t.where(F.col("leave_time").isNotNull() & ~F.isnan("leave_time")).count()
    assert a.agg(F.sum("n_rows")).first()[0] == total

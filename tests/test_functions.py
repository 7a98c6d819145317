import math

import pytest
from pyspark.sql import functions as F

from roadtime.functions import (
    duration_seconds,
    format_duration,
    parse_number,
    parse_whole_number,
    percent_error,
    safe_ratio,
    to_flag,
    to_indicator,
)
from roadtime.functions.windows import window_index, window_start_end
from roadtime.operators.traffic import link_window_counts


def test_clock_text(spark):
    df = spark.createDataFrame([(3723004.0,), (90000000.0,), (360000000.0,), (None,), (float("nan"),), (-1.0,),
                                (0.4,), (999.6,)], "ms double")
    got = [r[0] for r in df.select(format_duration("ms")).collect()]
    assert got == ["01:02:03.004", "25:00:00.000", "100:00:00.000", None, None, None, "00:00:00.000",
                   "00:00:01.000"]


def test_flags(spark):
    df = spark.createDataFrame([(0.5,), (0.0,), (-1.0,), (float("nan"),), (None,)], "x double")
    rows = df.select(to_flag("x").alias("f"), to_indicator(to_flag("x")).alias("i")).collect()
    assert [r.f for r in rows] == [True, False, False, False, None]
    assert [r.i for r in rows] == [1.0, 0.0, 0.0, 0.0, None]


def test_text_to_numbers(spark):
    texts = ["7.0", "7.9", " 7.0 ", "7", "-7.9", "0 - 1", "NA", "", "NaN", "1.2345E+02", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_whole_number("t").alias("i"), parse_number("t").alias("d")).collect()
    assert [r.i for r in rows] == [7, 7, 7, 7, -7, None, None, None, None, 123, None]
    d = [r.d for r in rows]
    assert d[:5] == [7.0, 7.9, 7.0, 7.0, -7.9] and d[5:8] == [None, None, None]
    assert math.isnan(d[8]) and d[9] == pytest.approx(123.45) and d[10] is None


def test_ratio_and_percent_error(spark):
    df = spark.createDataFrame([(4.0, 2.0), (4.0, 0.0), (0.0, 0.0), (None, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [2.0, None, None, None]
    df = spark.createDataFrame([(10.0, 8.0), (20.0, 23.0), (0.0, 1.0)], "y double, p double")
    assert [r[0] for r in df.select(percent_error("y", "p")).collect()] == [20.0, -15.0, None]


def test_duration_text():
    assert duration_seconds(300) == 300
    assert duration_seconds("5 minutes") == 300
    assert duration_seconds("1 hour") == 3600
    assert duration_seconds("100 seconds") == 100
    with pytest.raises(ValueError):
        duration_seconds("1 month")
    with pytest.raises(ValueError):
        duration_seconds("0 seconds")


def test_windows_are_epoch_aligned_and_half_open(spark):
    df = spark.createDataFrame([(0.0,), (99.999,), (100.0,), (-1.0,)], "t double")
    idx = window_index("t", 100)
    start, end = window_start_end(idx, 100)
    rows = df.select(F.unix_micros(start).alias("s"), F.unix_micros(end).alias("e")).collect()
    assert [(r.s // 10**6, r.e // 10**6) for r in rows] == [(0, 100), (0, 100), (100, 200), (-100, 0)]


def test_white_space_around_numbers_is_ignored(spark):
    rows = spark.createDataFrame([("\t7.5\r\n",), (" 1e2\x0b",), ("1 2",), ("\t",)], "text string")
    assert [r[0] for r in rows.select(parse_number("text")).collect()] == [7.5, 100.0, None, None]


def test_times_beyond_timestamps_have_no_window(spark):
    rows = [(1, "a", 5.0, 0.0, leave) for leave in (5.0, float("inf"), float("-inf"), 1e15, float("nan"), None)]
    traversals = spark.createDataFrame(rows, "link_id long, vehicle_id string, travel_time double, enter_time double, leave_time double")
    assert [r.n_rows for r in link_window_counts(traversals).collect()] == [1]

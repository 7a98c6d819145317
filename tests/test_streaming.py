"""Streams that stop and go on, batches that come again, and streams without usable rows."""

import os

import pytest

from roadtime.operators.occupancy import link_occupancy
from roadtime.operators.traffic import hourly_link_profile, link_window_counts
from roadtime.streaming import windows as sw

SCHEMA = "link_id bigint, vehicle_id string, travel_time double, enter_time double, leave_time double"
# Made-up traffic: rows of the last batches are late and change early windows.
BATCHES = [[(1, "a", 10.0, 0.0, 10.0), (1, "b", 20.0, 5.0, 400.0)], [(1, "c", 30.0, 2.0, 8000.0), (2, "d", None, 1.0, 2.0)],
           [(1, "e", 50.0, 1.0, 11.0), (1, "a", 10.0, 0.0, 10.0)], [(2, "f", 4.0, 0.0, 3.0), (1, "g", 1.0, 6.0, float("nan"))]]


def rows_of(df, columns):
    return sorted(map(tuple, df.select(columns).collect()), key=repr)


def test_batches_applied_again_change_nothing(spark, scratch_dir):
    batches = [spark.createDataFrame(b, SCHEMA) for b in BATCHES]
    for k in (0, 1, 1, 2, 3, 3, 0, 2):
        sw.upsert_window_batch(batches[k], scratch_dir, k)
    want = link_window_counts(spark.createDataFrame(sum(BATCHES, []), SCHEMA))
    assert rows_of(sw.read_window_aggregate(spark, scratch_dir), want.columns) == rows_of(want, want.columns)

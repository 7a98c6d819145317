from pyspark.sql import functions as F

from roadtime.functions.scalars import parse_number
from roadtime.operators.cohort import parse_link_ids
from roadtime.plans import features


def test_only_decimal_text_is_a_number(spark):
    texts = ["7", " 7.0 ", "1.5E+02", ".5", "-3", "NaN", "7d", "7f", "0x1p3", "inf", "0 - 1", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number(F.col("t")).alias("n")).collect()
    assert [r.n for r in rows[:5]] == [7.0, 7.0, 150.0, 0.5, -3.0] and rows[5].n != rows[5].n
    assert [r.n for r in rows[6:]] == [None] * 7


def test_carriage_returns_inside_a_line_are_removed(spark):
    lines = spark.createDataFrame([("12\r3\r",), (" 45",), ("",)], "value string")
    assert {r.link_id for r in parse_link_ids(lines).collect()} == {123, 45}


def test_split_has_every_training_row_once(spark, sf_small):
    keys = ["link_id", "window_start"]
    split, training = features.split_assignment(spark, sf_small), features.training_table_job(spark, sf_small)
    assert split.select(keys).exceptAll(training.select(keys)).count() == 0
    assert training.select(keys).exceptAll(split.select(keys)).count() == 0

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roadtime.operators import cohort as co
from roadtime.operators import quality as qu
from roadtime.plans.quality import parse_link_text

TRAV = "link_id bigint, vehicle_id string, travel_time double, enter_time double, leave_time double"
LINKS = ("link_id bigint, from_node bigint, to_node bigint, length double, capacity double, "
         "flow_capacity double, lanes double, free_speed double")
NAN = float("nan")


def test_traversal_statuses(spark):
    # Made-up rows, one per failing check, plus exact repeats.
    rows = [(1, "a", 10.0, 0.0, 10.0), (1, "a", 10.0, 0.0, 10.0), (1, "a", 10.0, 0.0, 10.0),
            (None, "b", 1.0, 0.0, 1.0), (1, "c", 1.0, None, 1.0), (1, "d", 1.0, 0.0, NAN),
            (1, "e", 1.0, 5.0, 4.0), (1, "f", -1.0, 0.0, 1.0), (1, "g", None, 0.0, 1.0),
            (1, "h", 5.0, 0.0, 1.0), (7, "i", 1.0, 0.0, 1.0), (1, None, 1.0, 0.0, 1.0),
            (1, "k", NAN, 0.0, 1.0), (1, "k", NAN, 0.0, 1.0), (1, "m", 1.4, 0.0, 1.0)]
    links = spark.createDataFrame([(1, 1, 2, 10.0, 1.0, 1.0, 1.0, 1.0)], LINKS)
    got = sorted(r.status for r in qu.traversal_status(spark.createDataFrame(rows, TRAV), links).collect())
    want = sorted(["ok", "repeat", "repeat", "null_link", "null_time", "null_time", "reversed", "bad_travel_time",
                   "bad_travel_time", "inconsistent", "unknown_link", "null_vehicle", "bad_travel_time", "repeat",
                   "ok"])
    assert got == want


def test_road_link_statuses(spark):
    rows = [(1, 1, 2, 10.0, 1.0, 1.0, 1.0, 1.0), (1, 1, 2, 10.0, 1.0, 1.0, 1.0, 1.0),
            (2, 1, 2, 10.0, None, 1.0, 1.0, 1.0), (3, 1, 2, -1.0, 1.0, 1.0, 1.0, 1.0),
            (4, 1, 2, 10.0, 1.0, 1.0, 0.0, 1.0), (5, 1, 2, 10.0, 1.0, 1.0, 1.0, NAN)]
    got = sorted(r.status for r in qu.road_link_status(spark.createDataFrame(rows, LINKS)).collect())
    assert got == sorted(["ok", "repeat", "missing_attribute", "bad_value", "bad_value", "missing_attribute"])


def test_null_audit_names_columns_in_order(spark):
    rows = [(1, None, None, 1.0, 2.0), (1, "a", NAN, 1.0, 2.0), (1, "a", 1.0, 1.0, None), (1, "a", 1.0, 1.0, None)]
    got = [list(r.null_columns) for r in qu.null_audit(spark.createDataFrame(rows, TRAV)).collect()]
    assert sorted(got) == [["leave_time"], ["leave_time"], ["vehicle_id", "travel_time"]]


def test_cohort_lines(spark):
    # Made-up id lines with the stray carriage returns, spaces and blanks of a hand-kept list.
    lines = spark.createDataFrame([("674\r",), (" 5085",), ("",), ("0071",), ("71",), ("  ",)], "value string")
    assert sorted(r.link_id for r in co.parse_link_ids(lines).collect()) == [71, 674, 5085]
    bad = spark.createDataFrame([("12",), ("12a",)], "value string")
    with pytest.raises(Exception, match="12a"):
        co.parse_link_ids(bad).collect()


def test_link_text():
    assert parse_link_text(" 71\r\n") == 71
    with pytest.raises(ValueError, match="7x"):
        parse_link_text("7x")


def test_missing_cohort_list_fails(spark, scratch_dir):
    from roadtime.sources.tables import read_cohort_lines
    with pytest.raises(AnalysisException):
        read_cohort_lines(spark, f"{scratch_dir}/nothing-here")


def test_cap_per_link(spark):
    import datetime as dt
    t0 = dt.datetime(1970, 1, 1)
    rows = [(1, t0 + dt.timedelta(minutes=5 * i)) for i in range(5)] + [(2, t0)]
    df = spark.createDataFrame(rows, "link_id bigint, window_start timestamp")
    got = sorted((r.link_id, r.window_start) for r in co.cap_per_link(df, 2).collect())
    assert got == [(1, t0), (1, t0 + dt.timedelta(minutes=5)), (2, t0)]


def test_hourly_csv_reads_like_parquet(spark, sf_small, scratch_dir):
    from roadtime.sources.tables import read_hourly_stats
    stored = read_hourly_stats(spark, sf_small)
    path = f"{scratch_dir}/hourly_csv"
    stored.write.option("header", True).option("compression", "gzip").option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).option("emptyValue", "").csv(path)
    again = read_hourly_stats(spark, path, fmt="csv")
    assert again.columns == stored.columns
    # CSV cannot tell an empty field from NULL; compare with empties read as NULL.
    from pyspark.sql import functions as F
    norm = stored.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in stored.columns])
    again = again.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in again.columns])
    assert norm.exceptAll(again).count() == 0 and again.exceptAll(norm).count() == 0


def test_many_copies_are_rebuilt_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(qu, "REPEAT_CHUNK_ROWS", 4)
    # Made-up rows: one row copied 25 times, another twice, one single.
    rows = [(1, "a", 1.0, 0.0, 1.0)] * 25 + [(1, "b", 1.0, 0.0, 1.0)] * 2 + [(1, "c", 1.0, 0.0, 1.0)]
    links = spark.createDataFrame([(1, 1, 2, 10.0, 1.0, 1.0, 1.0, 1.0)], LINKS)
    out = qu.traversal_status(spark.createDataFrame(rows, TRAV), links)
    got = {(r.vehicle_id, r.status): r["count"] for r in out.groupBy("vehicle_id", "status").count().collect()}
    assert got == {("a", "ok"): 1, ("a", "repeat"): 24, ("b", "ok"): 1, ("b", "repeat"): 1, ("c", "ok"): 1}


def test_clean_and_quarantined_rows_are_written_apart(spark, sf_small, scratch_dir):
    from roadtime.plans.quality import validate_traversals
    validated = validate_traversals(spark, sf_small)
    qu.write_validated(validated, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine")
    clean = spark.read.parquet(f"{scratch_dir}/clean")
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    counts = {r.status: r.n_rows for r in qu.status_counts(validated).collect()}
    assert clean.count() == counts.get("ok", 0)
    assert quarantine.count() == sum(v for k, v in counts.items() if k != "ok")
    assert sum(counts.values()) == spark.read.parquet(f"{sf_small}/link_traversals.parquet").count()
    assert "status" not in clean.columns and quarantine.where("status = 'ok'").count() == 0


def test_cohort_list_from_a_text_file(spark, scratch_dir):
    from roadtime.sources.tables import read_cohort_lines
    path = f"{scratch_dir}/ids.txt"
    # Made-up id list with Windows line ends and no final newline.
    with open(path, "w", newline="") as f:
        f.write("31\r\n80442\r\n 71\r\n31")
    ids = co.parse_link_ids(read_cohort_lines(spark, path, fmt="text"))
    assert sorted(r.link_id for r in ids.collect()) == [31, 71, 80442]


def test_links_under_the_cap_are_not_shuffled(spark):
    rows = [(1, i) for i in range(5)] + [(k, i) for k in range(2, 20) for i in range(2)] + [(None, i) for i in range(4)]
    df = spark.createDataFrame(rows, "link_id bigint, window_start int").repartition(5).withColumn("part", F.spark_partition_id()).localCheckpoint()
    capped = co.cap_per_link(df, 3).withColumn("now", F.spark_partition_id()).collect()
    assert sorted((r.link_id or 0, r.window_start) for r in capped) == sorted((k or 0, i) for k, i in rows if i < 3)
    assert all(r.part == r.now for r in capped if r.link_id in range(2, 20))

"""Reports on a few made-up traversals, against results worked out by hand."""

import datetime as dt

import pytest

from roadtime.plans import features, quality, traffic

LINKS = [(1, 10, 11, 100.0, 900.0, 900.0, 1.0, 10.0), (2, 11, 12, 50.0, 900.0, 900.0, 1.0, 25.0), (3, 12, 13, 30.0, 900.0, 900.0, 1.0, 0.0)]
TRAVERSALS = [(1, "a", 20.0, 0.0, 20.0), (1, "b", 10.0, 10.0, 20.0), (1, "c", 30.0, 290.0, 320.0), (1, "g", 5.0, 100.0, None),
              (2, "d", 4.0, 0.0, 4.0), (2, "e", None, 3598.0, 3604.0), (9, "f", 7.0, 0.0, 7.0)]
HOURLY = [("1.0", "0.0", "AVG", "3.0", "18.0"), ("1.0", "0.0", "MIN", "3.0", "1.0"), ("1.0", "0.0 - 30.0", "AVG", "3.0", "2.0"),
          (" 2", "1.0\t", "AVG", "1", "5")]


def at(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


EXPECTED = {
    traffic.busiest_windows: [(1, 1, at(0), 2), (2, 1, at(300), 1), (3, 2, at(0), 1), (4, 2, at(3600), 1), (5, 9, at(0), 1)],
    traffic.slowest_links: [(1, 1, 4, 10.0, 25.0), (2, 2, 1, 2.0, 2.0)],
    traffic.network_time_profile: [(at(0), at(900), 5, 3, 14.2), (at(3600), at(4500), 1, 1, None)],
    traffic.congestion_ratios: [(1, at(0), 15.0, 10.0, 1.5), (1, at(300), 30.0, 10.0, 3.0), (2, at(0), 4.0, 2.0, 2.0)],
    traffic.link_speed_profile: [(1, 0, 3, 55 / 9, 10.0, 5.5 / 9), (2, 0, 1, 12.5, 25.0, 0.5)],
    quality.orphan_traversals: [(9, 1, 7.0, 7.0)],
    quality.cohort_coverage: [(1, True, 4, 2, "ready"), (2, True, 2, 2, "ready"), (3, True, 0, 0, "idle"), (77, False, 0, 0, "missing")],
    quality.hourly_calibration_gap: [(1, 0, 18.0, 20.0, 2.0, 3.0, 3), (2, 1, 5.0, None, None, 1.0, 1)],
    features.occupancy_peaks: [(1, 0, 3, 1.0, 1 / 3), (2, 0, 2, 0.0, 0.0), (9, 0, 1, 0.0, 0.0)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in (
            ("road_links", LINKS, "link_id long, from_node long, to_node long, length double, capacity double, flow_capacity double, lanes double, free_speed double"),
            ("link_traversals", TRAVERSALS, "link_id long, vehicle_id string, travel_time double, enter_time double, leave_time double"),
            ("hourly_link_stats", [(link, hour, "100", "10", "900", *rest) for link, hour, *rest in HOURLY],
             "link string, hour string, length string, freespeed string, capacity string, stat string, volume string, traveltime string"),
            ("cohort_lines", [(" 1",), ("2\r",), ("",), ("3",), ("77",), ("1",)], "value string")):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, tables, job):
    rows = sorted(map(tuple, job(spark, tables).collect()))
    assert len(rows) == len(EXPECTED[job])
    for row, expected in zip(rows, EXPECTED[job]):
        assert row == tuple(pytest.approx(x) if isinstance(x, float) else x for x in expected)

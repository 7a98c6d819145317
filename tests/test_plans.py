"""Plan shape: pruned scans, pushed filters, no Cartesian products."""

from roadtime.operators.quality import traversal_status
from roadtime.plans import quality, traffic
from roadtime.sources.tables import read_road_links, read_traversals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _checked(spark, tables_dir):
    return traversal_status(read_traversals(spark, tables_dir), read_road_links(spark, tables_dir, distinct=False))


def test_scan_reads_only_needed_columns(spark, sf_medium):
    plan = _plan(traffic.hourly_link_profile(spark, sf_medium))
    assert "ReadSchema: struct<link_id:bigint,travel_time:double,leave_time:double>" in plan


def test_link_filter_reaches_the_scan(spark, sf_medium):
    plan = _plan(quality.single_link_rows(spark, sf_medium, "71"))
    assert "PushedFilters: [IsNotNull(link_id), EqualTo(link_id,71)]" in plan


def test_no_cartesian_products(spark, sf_medium):
    for df in (traffic.freeflow_errors(spark, sf_medium), traffic.link_traffic_summary(spark, sf_medium), _checked(spark, sf_medium)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_validation_scans_the_traversals_once(spark, sf_small):
    checked = _checked(spark, sf_small)
    checked.collect()
    final = _plan(checked).split("Initial Plan")[0]
    assert "ReusedExchange" in final

"""The physical plans keep the properties the design relies on."""

from __future__ import annotations

from sightline import catalog
from sightline.operators import dedup
from sightline.plans import reports
from tests.conftest import tables
from tests.helpers import sightings


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    plan = plan_text(catalog.top_items_per_location(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert plan.count("WindowGroupLimit") >= 2
    assert "Partial" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dimension_scan_reads_only_the_key(spark):
    plan = plan_text(catalog.known_locations(spark, tables("sf0.001")))
    assert "ReadSchema: struct<geographical_location_oid:bigint>" in plan


def test_salted_plan_has_two_aggregations(spark):
    plan = plan_text(catalog.detection_counts_salted(spark, tables("sf0.001")))
    assert "xxhash64" in plan
    assert plan.count("HashAggregate") >= 4


def test_salted_count_reads_the_detections_once_more_only(spark):
    """Hot locations are measured in one scan; the counting plan has the other."""
    hot = catalog.hot_locations_exact(spark, tables("sf0.001"))
    hot.collect()
    assert "ReusedExchange" in plan_text(hot)
    counted = plan_text(catalog.detection_counts_salted(spark, tables("sf0.001")))
    assert counted.split("== Initial Plan ==")[-1].count("FileScan parquet") == 1


def test_ranking_report_is_a_distributed_top_k(spark):
    plan = plan_text(catalog.ranking_report(spark, tables("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_dimension_over_the_bound_is_not_broadcast(spark):
    from sightline import schemas as S
    from sightline.operators.joins import distinct_keys, keep_listed
    from sightline.sources.tables import read_detections, read_locations, table_path

    folder = tables("sf0.001")
    facts = read_detections(spark, table_path(folder, "detections"))
    keys = distinct_keys(read_locations(spark, table_path(folder, "locations")), S.LOCATION)
    small = plan_text(keep_listed(facts, keys, S.LOCATION))
    large = plan_text(keep_listed(facts, keys, S.LOCATION, max_bytes=1))
    assert "BroadcastHashJoin" in small
    assert "SortMergeJoin" in large and "BroadcastExchange" not in large.split("== Initial Plan ==")[-1]


def test_duplicates_are_grouped_in_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 10)
    rows = sightings(spark, [(n % 400, n, 1, "car") for n in range(770)])
    report = reports.duplicate_detections(rows)
    assert "hashpartitioning(detection_oid" in plan_text(report) and ", 77)" in plan_text(report)
    assert report.count() == 370

"""Operator behaviour on small hand-built inputs, including odd rows."""

from __future__ import annotations

import pytest

from sightline import schemas as S
from sightline.operators.counts import count_by, hot_keys, salted_count
from sightline.operators.joins import enrich, one_row_per_key
from sightline.operators.ranking import ordered_preview
from sightline.plans.top_items import (
    detection_counts,
    detection_counts_salted,
    earliest_detections,
    project_result,
    top_items,
)
from tests.helpers import locations, sightings, sorted_rows


def test_dedup_empty_input(spark):
    assert earliest_detections(sightings(spark, [])).count() == 0


def test_dedup_nulls_last_and_null_ids_form_one_group(spark):
    rows = [(1, None, 1, "van"), (1, 10, 1, "fox"), (None, 5, 1, "a"), (None, 3, 2, "b"), (None, None, 3, "c")]
    kept = {r[S.DETECTION]: r[S.ITEM] for r in earliest_detections(sightings(spark, rows)).collect()}
    assert kept == {1: "fox", None: "b"}


def test_dedup_is_idempotent(spark):
    rows = [(1, 3, 1, "a"), (1, 2, 2, "b"), (2, 7, None, None), (None, 1, 1, "z"), (None, 1, 1, "y")]
    once = earliest_detections(sightings(spark, rows))
    assert sorted_rows(earliest_detections(once)) == sorted_rows(once)


def test_names_compare_exactly(spark):
    rows = [(1, 1, 1, "van"), (2, 1, 1, "Van"), (3, 1, 1, "élan"), (4, 1, 1, "van "), (5, 1, 1, "élan")]
    ranked = top_items(sightings(spark, rows), locations(spark, [1]))
    assert [r[S.ITEM] for r in ranked.orderBy(S.RANK).collect()] == ["Van", "élan", "van", "van ", "élan"]


def test_null_time_and_null_location(spark):
    rows = [(1, None, 1, "van"), (1, 10, 1, "fox"), (2, 10, None, "owl")]
    assert sorted_rows(top_items(sightings(spark, rows), locations(spark, [1, 2]))) == [(1, 1, "fox")]


def test_result_projection_refuses_nulls(spark):
    good = spark.createDataFrame([(1, 1, "car")], "geographical_location_oid bigint, item_rank int, item_name string")
    assert project_result(good).collect()[0] == (1, 1, "car")
    assert [f.dataType.simpleString() for f in project_result(good).schema.fields] == ["bigint", "int", "string"]
    bad = spark.createDataFrame([(1, 1, None)], "geographical_location_oid bigint, item_rank int, item_name string")
    with pytest.raises(Exception, match="item_name is null"):
        project_result(bad).collect()


def test_salted_count_equals_plain_count(spark):
    rows = [(i, i, 0 if i % 5 < 3 else i % 4, f"item{i % 3}") for i in range(1, 300)] + [(7, 1, 0, "dup"), (None, 1, 0, "n")]
    df = sightings(spark, rows)
    plain = sorted_rows(detection_counts(df))
    for splits in (1, 2, 12):
        assert sorted_rows(detection_counts_salted(df, splits=splits)) == plain
    hot = spark.createDataFrame([(0,), (3,)], "geographical_location_oid bigint")
    assert sorted_rows(detection_counts_salted(df, hot=hot, splits=5)) == plain
    with pytest.raises(ValueError):
        detection_counts_salted(df, splits=0)


def test_salted_count_generic(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k bigint, v string")
    hot = spark.createDataFrame([(1,)], "k bigint")
    got = sorted_rows(salted_count(df, ["k", "v"], hot, "k", "v", 3, "n"))
    assert got == sorted_rows(count_by(df, ["k", "v"], "n"))


def test_hot_keys_exact_and_sampled(spark):
    df = spark.createDataFrame([(0,)] * 60 + [(i,) for i in range(1, 41)] + [(None,)] * 20, "k bigint")
    exact = {r["k"]: r["row_share"] for r in hot_keys(df, "k", 0.05).collect()}
    assert exact == {0: pytest.approx(0.5)}
    sampled = {r["k"] for r in hot_keys(df, "k", 0.05, fraction=0.9, seed=1).collect()}
    assert sampled == {0}
    with pytest.raises(ValueError):
        hot_keys(df, "k", 0.0)


def test_enrich_strategies_agree_and_do_not_multiply(spark):
    facts = sightings(spark, [(1, 1, 1, "a"), (2, 1, 2, "b"), (3, 1, 3, "c"), (4, 1, None, "d")])
    dim = spark.createDataFrame([(1, "one"), (1, "ONE "), (2, None), (3, " ")], S.LOCATION_SCHEMA)
    labels = one_row_per_key(dim, S.LOCATION, S.LABEL)
    results = [sorted_rows(enrich(facts, labels, S.LOCATION, s).select(S.DETECTION, S.LABEL)) for s in ("auto", "broadcast", "merge", "shuffle_hash")]
    assert all(r == results[0] for r in results)
    assert results[0] == sorted([(1, "ONE "), (2, None), (3, " ")], key=repr)
    with pytest.raises(ValueError):
        enrich(facts, labels, S.LOCATION, "nested_loop")


def test_ordered_preview(spark):
    df = spark.createDataFrame([(2, 1), (1, 2), (1, 1), (None, 1)], "a bigint, b int")
    assert [tuple(r) for r in ordered_preview(df, ["a", "b"], 3).collect()] == [(1, 1), (1, 2), (2, 1)]
    assert ordered_preview(df, ["a", "b"]).collect()[-1]["a"] is None


def test_daily_item_trend_uses_the_calendar_day_before(spark):
    from sightline.plans.trends import daily_item_trend

    day = 86400
    rows = [(1, 0, 1, "car"), (2, 10, 1, "car"), (3, day, 1, "car"), (4, 3 * day, 1, "car"), (4, 3 * day + 5, 1, "car"),
            (5, 3 * day, 1, None), (6, 4 * day, 1, None), (7, 4 * day, 9, "car")]
    got = [(str(r[0]), r[2], r[3], r[4], r[5]) for r in daily_item_trend(sightings(spark, rows), locations(spark, [1])).orderBy("detection_date", "item_name").collect()]
    assert got == [
        ("1970-01-01", "car", 2, 0, 2),
        ("1970-01-02", "car", 1, 2, -1),
        ("1970-01-04", None, 1, 0, 1),
        ("1970-01-04", "car", 1, 0, 1),
        ("1970-01-05", None, 1, 1, 0),
    ]


def test_sampled_hot_locations_stay_close_to_exact(spark):
    from sightline import catalog
    from sightline.operators.counts import key_shares
    from sightline.sources.tables import read_detections, table_path
    from tests.conftest import tables

    folder = tables("sf0.1")
    shares = key_shares(read_detections(spark, table_path(folder, "detections")), S.LOCATION)
    exact_all = {r[0]: r[1] for r in shares.collect()}
    sampled = {r[0]: r[1] for r in catalog.hot_locations(spark, folder).collect()}
    for location, share in sampled.items():
        assert abs(share - exact_all[location]) <= 0.01
        assert exact_all[location] >= 0.03
    assert {loc for loc, share in exact_all.items() if share >= 0.07} <= set(sampled)

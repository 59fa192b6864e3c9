"""Properties of the ranking on generated inputs, checked against plain Python."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sightline import schemas as S
from sightline.plans.top_items import (
    detection_counts,
    detection_counts_salted,
    earliest_detections,
    top_items,
)
from tests.helpers import detections, locations, sorted_rows

ITEMS = st.sampled_from(["car", "Car", "car ", "caf\u00e9", "cafe\u0301", "dog", None])
ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.integers(0, 2)),
        st.one_of(st.none(), st.integers(0, 12)),
        ITEMS,
        st.one_of(st.none(), st.integers(0, 5)),
    ),
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _key(value, stand_in):
    return (value is None, stand_in if value is None else value)


def earliest_in_python(rows):
    best = {}
    for row in rows:
        loc, cam, det, item, t = row
        rank = (_key(t, 0), _key(loc, 0), _key(item, ""), _key(cam, 0))
        if det not in best or rank < best[det][0]:
            best[det] = (rank, row)
    return [row for _, row in best.values()]


def ranking_in_python(rows, known, top_x):
    kept = [r for r in earliest_in_python(rows) if r[0] is not None and r[0] in known]
    counts = Counter((r[0], r[3]) for r in kept)
    result = []
    for loc in {loc for loc, _ in counts}:
        members = sorted(
            ((item, n) for (l, item), n in counts.items() if l == loc),
            key=lambda m: (-m[1], _key(m[0], "")),
        )
        result += [(loc, rank, item) for rank, (item, _) in enumerate(members[:top_x], start=1)]
    return sorted(result, key=repr)


@SETTINGS
@given(rows=ROWS, top_x=st.integers(1, 4))
def test_ranking_matches_python(spark, rows, top_x):
    got = sorted_rows(top_items(detections(spark, rows), locations(spark, [0, 1, 2]), top_x))
    assert got == ranking_in_python(rows, {0, 1, 2}, top_x)


@SETTINGS
@given(rows=ROWS)
def test_order_and_partitioning_do_not_matter(spark, rows):
    df = detections(spark, rows)
    shuffled = detections(spark, list(reversed(rows))).repartition(3)
    assert sorted_rows(earliest_detections(df)) == sorted_rows(earliest_detections(shuffled))
    assert sorted_rows(earliest_detections(earliest_detections(df))) == sorted_rows(earliest_detections(df))


@SETTINGS
@given(rows=ROWS, splits=st.integers(1, 5))
def test_salting_never_changes_counts(spark, rows, splits):
    df = detections(spark, rows)
    hot = spark.createDataFrame([(0,), (1,)], f"{S.LOCATION} bigint")
    assert sorted_rows(detection_counts_salted(df, hot=hot, splits=splits)) == sorted_rows(detection_counts(df))


@SETTINGS
@given(rows=ROWS, top_x=st.integers(1, 3))
def test_top_n_is_a_prefix_of_top_n_plus_one(spark, rows, top_x):
    df, dim = detections(spark, rows), locations(spark, [0, 1, 2, 3])
    smaller = set(sorted_rows(top_items(df, dim, top_x)))
    larger = sorted_rows(top_items(df, dim, top_x + 1))
    assert smaller == {r for r in larger if r[1] <= top_x}

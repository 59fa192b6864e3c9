"""The ranking's rules, each against a plain statement of it over generated rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sightline import schemas as S
from sightline.operators.joins import distinct_keys, keep_listed
from sightline.operators.ranking import flatten_ranked, top_n_lists, top_n_rows
from sightline.plans.top_items import detection_counts, earliest_detections, known_location_counts, project_result, top_items
from tests.helpers import locations, sightings, sorted_rows

KNOWN = [11, 12, 13]
NAMES = ["Ångström", "anvil", "Anvil", "anvil ", "buoy", "winch", "zip line"]


def generated(seed: int, rows: int = 400) -> list[tuple]:
    """(id, time, location, item): ids repeat, times tie, and some locations are unknown."""
    pick = random.Random(seed)
    return [(pick.randrange(rows // 2), pick.randrange(6), pick.choice([*KNOWN, 98, 99]), pick.choice(NAMES)) for _ in range(rows)]


def earliest(rows: list[tuple]) -> list[tuple]:
    """One row per id: least time, then least location, then least item."""
    kept = {}
    for row in sorted(rows, key=lambda r: (r[1], r[2], r[3]), reverse=True):
        kept[row[0]] = row
    return list(kept.values())


def ranked(counts: Counter, most: int) -> list[tuple]:
    result = []
    for place in {place for place, _ in counts}:
        own = sorted((-n, item) for (of, item), n in counts.items() if of == place)
        result += [(place, rank, item) for rank, (_, item) in enumerate(own[:most], 1)]
    return sorted(result)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_every_rule_on_generated_rows(spark, seed):
    rows = generated(seed)
    df, dim = sightings(spark, rows), locations(spark, [*KNOWN, KNOWN[0], 500])
    kept = earliest(rows)
    found = earliest_detections(df).select(S.DETECTION, S.DETECTED_AT, S.LOCATION, S.ITEM)
    assert sorted_rows(found) == sorted(kept, key=repr)
    counts = Counter((place, item) for _, _, place, item in kept)
    assert sorted_rows(detection_counts(df)) == sorted(((*key, n) for key, n in counts.items()), key=repr)
    known = Counter({key: n for key, n in counts.items() if key[0] in KNOWN})
    assert sorted_rows(known_location_counts(df, dim)) == sorted(((*key, n) for key, n in known.items()), key=repr)
    for most in (1, 4, 50):
        assert sorted(map(tuple, top_items(df, dim, most).collect())) == ranked(known, most)


def test_an_id_first_seen_at_an_unknown_place_counts_nowhere(spark):
    rows = [(70, 3, 98, "winch"), (70, 4, KNOWN[0], "winch"), (71, 5, KNOWN[0], "buoy")]
    assert sorted_rows(top_items(sightings(spark, rows), locations(spark, KNOWN))) == [(KNOWN[0], 1, "buoy")]


def test_nothing_ranks_without_known_places(spark):
    df = sightings(spark, generated(4, 20))
    assert top_items(df, locations(spark, [])).isEmpty()
    assert keep_listed(df, distinct_keys(locations(spark, []), S.LOCATION), S.LOCATION).isEmpty()


def test_lists_and_rows_agree_and_flatten_keeps_list_order(spark):
    pick = random.Random(5)
    marks = {(team, name): pick.randrange(4) for team in range(6) for name in NAMES[: team + 1]}
    df = spark.createDataFrame([(*key, n) for key, n in marks.items()], "team long, name string, marks long")
    best = sorted_rows(top_n_rows(df, "team", "name", "marks", 3).select("team", "item_rank", "name"))
    assert best == sorted(ranked(Counter(marks), 3), key=repr)
    assert sorted_rows(flatten_ranked(top_n_lists(df, "team", "name", "marks", 3), "team", member_name="name")) == best
    for few in (0, -2):
        with pytest.raises(ValueError):
            top_n_rows(df, "team", "name", "marks", few)


def test_a_null_fails_the_result_even_when_only_counted(spark):
    rows = spark.createDataFrame([(KNOWN[0], 1, "buoy"), (KNOWN[1], 1, None)], "geographical_location_oid long, item_rank int, item_name string")
    with pytest.raises(Exception, match="item_name is null"):
        project_result(rows).count()

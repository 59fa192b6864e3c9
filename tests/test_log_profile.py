"""Camera silences, payload fields and item spellings on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from sightline.plans.item_names import item_name_variants

FEED = "feed_partition int, feed_offset bigint, published_at timestamp, payload string"


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2026, 4, day, hour, tzinfo=dt.timezone.utc)


def message(camera: int | None) -> str:
    return json.dumps({"detection_oid": 1, "item_name": "cup", "timestamp_detected": 5, "video_camera_oid": camera})


def test_spellings_of_one_item_are_found(spark):
    names = [
        "Item A", "ItemA", "ItemA", " ITEM\u00a0A", "item-a", "caf\u00e9", "cafe\u0301", "CAF\u00c9", "stra\u00dfe", "STRASSE",
        " ", "", "\uff29tem", None, None, "x\x1fy", "xy",
    ]
    schema = "detection_oid long, geographical_location_oid long, video_camera_oid long, item_name string, timestamp_detected long"
    found = item_name_variants(spark.createDataFrame([(n, 1, 1, name, 1) for n, name in enumerate(names)], schema))
    groups = {
        "ItemA": ["Item A", "ItemA", " ITEM\u00a0A"], "CAF\u00c9": ["caf\u00e9", "cafe\u0301", "CAF\u00c9"],
        "STRASSE": ["stra\u00dfe", "STRASSE"], "": [" ", ""],
    }
    assert sorted(map(tuple, found.collect())) == sorted((main, name, names.count(name)) for main, own in groups.items() for name in own)

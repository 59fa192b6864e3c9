"""Rebuilding the serving table in batch from the whole detection log.

The streaming job keeps the first copy of an id to arrive within its retry
window; after an outage or a logic change the serving table is rebuilt from
the log with the batch rule instead: the earliest copy of every id, ties
broken by location, item and camera. The rebuilt table replaces the served
one atomically. Stop the serving stream first and give the log up to where it
stopped; once restarted, the stream adds its new events to the rebuilt table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sightline import schemas as S
from sightline.functions.columns import epoch_seconds_to_time
from sightline.operators.joins import enrich, one_row_per_key
from sightline.plans.top_items import earliest_detections
from sightline.sources.feed import EVENT_TIME, decode_feed, valid_messages
from sightline.streaming.serving import replace_serving


def serving_rows(feed: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per detection id of the log, earliest valid copy, known locations, labelled."""
    messages = valid_messages(decode_feed(feed)).select(*S.DETECTION_COLUMNS)
    kept = earliest_detections(messages)
    labels = one_row_per_key(locations, S.LOCATION, S.LABEL)
    labelled = enrich(kept, labels, S.LOCATION)
    return labelled.select(
        S.DETECTION, S.LOCATION, S.LABEL, S.CAMERA, S.ITEM,
        epoch_seconds_to_time(S.DETECTED_AT).alias(EVENT_TIME),
    )


def backfill_serving(feed: DataFrame, locations: DataFrame, serving_root: str) -> str:
    """Replace the serving table under ``serving_root``; returns the new version's folder."""
    return replace_serving(serving_rows(feed, locations), serving_root)

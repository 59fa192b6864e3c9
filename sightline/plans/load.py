"""Loading the detection log into the stored detections table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sightline import schemas as S
from sightline.plans.top_items import earliest_detections
from sightline.sources.feed import decode_feed, quarantined, valid_messages
from sightline.storage import publish_version


def merged_detections(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """One whole row per detection id over stored rows and valid messages: the earliest copy."""
    messages = valid_messages(decode_feed(feed)).select(*S.DETECTION_COLUMNS)
    return earliest_detections(stored.select(*S.DETECTION_COLUMNS).unionByName(messages))


def load_detections(stored: DataFrame, feed: DataFrame, table_root: str, quarantine_root: str) -> str:
    """Publish the stored table with the log's messages loaded; returns the new version's folder.

    Refused messages go to the quarantine table first. Readers keep the old
    version of the table until the new one is complete, and for good if the
    load fails. Loading the same messages again, in any order or in parts,
    gives the same table.
    """
    publish_version(quarantined(decode_feed(feed)), quarantine_root)
    return publish_version(merged_detections(stored, feed), table_root)

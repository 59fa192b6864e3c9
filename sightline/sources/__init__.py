"""Readers and writers: Parquet tables with column checks, and the detection log."""

from sightline.sources.feed import FEED_FIELDS, decode_feed, quarantined, valid_messages
from sightline.sources.parquet import read_replaced, replace_parquet, write_parquet, write_sorted_within_files
from sightline.sources.tables import (
    MissingColumnsError,
    read_checked,
    read_detections,
    read_feed,
    read_location_changes,
    read_locations,
    table_path,
)

__all__ = [
    "FEED_FIELDS",
    "MissingColumnsError",
    "decode_feed",
    "quarantined",
    "read_checked",
    "read_detections",
    "read_feed",
    "read_location_changes",
    "read_locations",
    "read_replaced",
    "replace_parquet",
    "table_path",
    "valid_messages",
    "write_parquet",
    "write_sorted_within_files",
]

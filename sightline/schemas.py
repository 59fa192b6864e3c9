"""Column names and schemas shared by the detection jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Fact table: one camera detection per row; ids may repeat.
LOCATION = "geographical_location_oid"
CAMERA = "video_camera_oid"
DETECTION = "detection_oid"
ITEM = "item_name"
DETECTED_AT = "timestamp_detected"

# Dimension: location labels.
LABEL = "geographical_location"

# Result columns.
RANK = "item_rank"
COUNT = "item_count"

DETECTION_COLUMNS = (LOCATION, CAMERA, DETECTION, ITEM, DETECTED_AT)
LOCATION_COLUMNS = (LOCATION, LABEL)
CHANGE_COLUMNS = ("change_id", LOCATION, LABEL, "change_type", "changed_at")
FEED_COLUMNS = ("feed_partition", "feed_offset", "published_at", "message_key", "payload")

DETECTION_SCHEMA = T.StructType(
    [
        T.StructField(LOCATION, T.LongType()),
        T.StructField(CAMERA, T.LongType()),
        T.StructField(DETECTION, T.LongType()),
        T.StructField(ITEM, T.StringType()),
        T.StructField(DETECTED_AT, T.LongType()),
    ]
)

LOCATION_SCHEMA = T.StructType(
    [T.StructField(LOCATION, T.LongType()), T.StructField(LABEL, T.StringType())]
)

# The detection log as it lands from the message broker.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("message_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The ranked result: three non-null columns.
RESULT_SCHEMA = T.StructType(
    [
        T.StructField(LOCATION, T.LongType(), False),
        T.StructField(RANK, T.IntegerType(), False),
        T.StructField(ITEM, T.StringType(), False),
    ]
)

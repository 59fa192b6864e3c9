"""Decoding the detection log: each message's JSON payload into typed fields.

A message is valid when its payload is a JSON object whose ``detection_oid``
and ``timestamp_detected`` are JSON integers and whose ``item_name`` is a
string. ``geographical_location_oid`` and ``video_camera_oid`` are optional:
absent or JSON null gives SQL null, any other non-integer makes the message
invalid. ``confidence`` is read where it is a JSON number and is else null;
other fields are ignored. Invalid messages keep their payload and get the first reason that
applies, so a quarantine table can show why they were refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions.columns import epoch_seconds_to_time
from sightline.functions.json import INTEGER, STRING, FieldRule, json_field_type

# The payload fields of a detection message, in output order.
FEED_FIELDS = (
    FieldRule(S.DETECTION, INTEGER, "bigint", True),
    FieldRule(S.LOCATION, INTEGER, "bigint", False),
    FieldRule(S.CAMERA, INTEGER, "bigint", False),
    FieldRule(S.ITEM, STRING, "string", True),
    FieldRule(S.DETECTED_AT, INTEGER, "bigint", True),
)

# How sure the detector was, from 0 to 1; only newer producers send it.
CONFIDENCE = "confidence"

# Reasons a message is refused, in the order they are tested.
NULL_PAYLOAD = "null_payload"
NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"

REASON = "reason"
EVENT_TIME = "event_time"


def _reason(payload: Column, parsed: Column, types: Column) -> Column:
    missing = F.lit(False)
    wrong = F.lit(False)
    for rule in FEED_FIELDS:
        found = types[rule.name]
        absent = found.isNull() | (found == F.lit("VOID"))
        if rule.required:
            missing = missing | absent
        wrong = wrong | (~absent & (found != F.lit(rule.json_type)))
    # Of JSON values, only objects begin with a brace.
    is_object = F.startswith(F.ltrim(payload, F.lit(" \t\n\r")), F.lit("{"))
    return (
        F.when(payload.isNull(), F.lit(NULL_PAYLOAD))
        .when(parsed.isNull() | ~is_object, F.lit(NOT_JSON))
        .when(missing, F.lit(MISSING_FIELD))
        .when(wrong, F.lit(WRONG_TYPE))
    )


# Follows the payload when it is parsed; text after a JSON value is otherwise ignored.
_END = "end of message"

_PAIR, _PARSED, _TYPES = "_payload_and_end", "_payload_parsed", "_payload_types"


def _with_end(payload: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{_END}"]')))


def _only_value(pair: Column) -> Column:
    ended = F.try_variant_get(pair, "$[1]", "string") == F.lit(_END)
    alone = F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(ended & alone, F.try_variant_get(pair, "$[0]", "variant"))


def parse_whole(payload: Column) -> Column:
    """The payload as a variant; null unless all of it is one JSON value."""
    return F.transform(F.array(_with_end(payload)), _only_value)[0]


def _decoded(payload: Column, parsed: Column, types: Column) -> Column:
    """A struct with ``reason`` (null when valid), the five decoded fields and ``confidence``."""
    fields = [
        F.when(
            types[rule.name] == F.lit(rule.json_type),
            F.variant_get(parsed, f"$.{rule.name}", rule.spark_type),
        ).alias(rule.name)
        for rule in FEED_FIELDS
    ]
    confidence = F.when(
        F.regexp_like(types[CONFIDENCE], F.lit("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")),
        F.try_variant_get(parsed, f"$.{CONFIDENCE}", "double"),
    )
    return F.struct(_reason(payload, parsed, types).alias(REASON), *fields, confidence.alias(CONFIDENCE))


def decode_feed(feed: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid), the decoded fields and ``event_time``.

    The parsed payload and its types are columns of their own, which Spark
    compiles and evaluates once per message; inside a lambda function they would
    be interpreted. The decoded struct is emitted through ``inline`` (a
    generator): later filters on ``reason`` cannot be pushed below a generator,
    so each payload is parsed exactly once however the result is used. Works on
    a static or a streaming frame.
    """
    names = [*(rule.name for rule in FEED_FIELDS), CONFIDENCE]
    parsed = feed.withColumn(_PAIR, _with_end(F.col("payload"))).withColumn(_PARSED, _only_value(F.col(_PAIR)))
    typed = parsed.withColumn(_TYPES, F.struct(*[json_field_type(F.col(_PARSED), name).alias(name) for name in names]))
    decoded = typed.select(*feed.columns, F.inline(F.array(_decoded(F.col("payload"), F.col(_PARSED), F.col(_TYPES)))))
    return decoded.withColumn(EVENT_TIME, epoch_seconds_to_time(S.DETECTED_AT))


def watermark_time() -> Column:
    """The time that moves a stream's watermark: event time, or publish time where that is earlier.

    A message with a detection time in the future cannot expire the state of
    all others.
    """
    return F.least(EVENT_TIME, "published_at")


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Valid messages with log position, decoded fields and event time."""
    return decoded.where(F.col(REASON).isNull()).select(
        "feed_partition",
        "feed_offset",
        "published_at",
        *[rule.name for rule in FEED_FIELDS],
        EVENT_TIME,
    )


def quarantined(decoded: DataFrame) -> DataFrame:
    """Refused messages as stored, with the reason."""
    return decoded.where(F.col(REASON).isNotNull()).select(
        "feed_partition", "feed_offset", "published_at", "payload", REASON
    )


def one_per_message(messages: DataFrame) -> DataFrame:
    """Drop second deliveries: a message is one (partition, offset)."""
    return messages.dropDuplicates(["feed_partition", "feed_offset"])

"""Data-quality and profiling reports over detections, the dimension and the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions.columns import seconds_between, utc_date
from sightline.operators.dedup import deal_by_key
from sightline.operators.joins import distinct_keys, drop_listed, fits_broadcast
from sightline.plans.top_items import earliest_detections, in_known_locations
from sightline.sources.feed import decode_feed, one_per_message, valid_messages


def _differs(c: str) -> Column:
    """Within a group, ``c`` takes two or more values, null counted as a value."""
    nulls = F.sum(F.col(c).isNull().cast("int"))
    values = F.count(F.col(c))
    return F.coalesce(F.min(c) != F.max(c), F.lit(False)) | ((nulls > 0) & (values > 0))


def duplicate_detections(detections: DataFrame) -> DataFrame:
    """Detection ids that occur in two or more rows, and how their copies differ.

    ``versions`` counts distinct (location, item, time) combinations, null
    equal to null; ``conflicting`` is whether the copies disagree on location
    or item. Rows are dealt by id once, which serves both groupings.
    """
    identified = detections.where(F.col(S.DETECTION).isNotNull())
    versions = (
        deal_by_key(identified, S.DETECTION, detections.count())
        .groupBy(S.DETECTION, S.LOCATION, S.ITEM, S.DETECTED_AT)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        versions.groupBy(S.DETECTION)
        .agg(
            F.sum("_copies").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min(S.DETECTED_AT).alias("first_detected"),
            F.max(S.DETECTED_AT).alias("last_detected"),
            (_differs(S.LOCATION) | _differs(S.ITEM)).alias("conflicting"),
        )
        .where(F.col("copies") >= 2)
    )


def orphan_location_detections(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Deduplicated detections per location the dimension does not list.

    These are the rows the ranking drops; a growing figure points at a
    dimension that lags behind the cameras.
    """
    kept = earliest_detections(detections).where(F.col(S.LOCATION).isNotNull())
    orphans = drop_listed(kept, distinct_keys(locations, S.LOCATION), S.LOCATION)
    return orphans.groupBy(S.LOCATION).agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct(S.ITEM).alias("distinct_items"),
        F.min(S.DETECTED_AT).alias("first_detected"),
        F.max(S.DETECTED_AT).alias("last_detected"),
    )


def location_detection_totals(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Per known location: deduplicated detections, distinct items, active cameras."""
    kept = in_known_locations(earliest_detections(detections), locations)
    return kept.groupBy(S.LOCATION).agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct(S.ITEM).alias("distinct_items"),
        F.count_distinct(S.CAMERA).alias("cameras"),
    )


# The checks of the detections quality report, in report order.
QUALITY_CHECKS = (
    "null_detection_oid",
    "null_location",
    "null_timestamp",
    "null_item",
    "padded_item",
    "unknown_location",
    "repeated_copy",
)


def detection_quality(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows of ``detections`` failing each check: exactly one row per check.

    Per-row checks are sums over one scan; ``unknown_location`` marks rows
    through a left join with the (measured, usually broadcast) key set;
    ``repeated_copy`` is the rows with an id minus the distinct ids.
    """
    keys = distinct_keys(locations, S.LOCATION).withColumn("_known", F.lit(True))
    side = F.broadcast(keys) if fits_broadcast(keys) else keys
    marked = detections.join(side, on=S.LOCATION, how="left")
    item = F.col(S.ITEM)
    padded = F.regexp_like(item, F.lit(r"^\s|\s$"))

    def flag(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    totals = marked.agg(
        flag(F.col(S.DETECTION).isNull()).alias("null_detection_oid"),
        flag(F.col(S.LOCATION).isNull()).alias("null_location"),
        flag(F.col(S.DETECTED_AT).isNull()).alias("null_timestamp"),
        flag(item.isNull()).alias("null_item"),
        flag(item.isNotNull() & padded).alias("padded_item"),
        flag(F.col(S.LOCATION).isNotNull() & F.col("_known").isNull()).alias("unknown_location"),
        (F.count(S.DETECTION) - F.count_distinct(S.DETECTION)).cast("bigint").alias("repeated_copy"),
    )
    stacked = ", ".join(f"'{name}', {name}" for name in QUALITY_CHECKS)
    return totals.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stacked}) AS (check, row_count)")


def duplicate_location_ids(locations: DataFrame) -> DataFrame:
    """Ids the dimension lists more than once, with their number of distinct labels."""
    return (
        locations.groupBy(S.LOCATION)
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct(S.LABEL).alias("distinct_labels"),
        )
        .where(F.col("listings") >= 2)
    )


def retry_window_profile(feed: DataFrame) -> DataFrame:
    """For ids sent in two or more log messages: how far apart the sends were.

    Sizes the streaming dedup window: ids whose spread exceeds it can be
    counted twice by the stream. A message delivered twice counts once; its
    copies carry the same id, so rows are dealt by id only once.
    """
    dealt = deal_by_key(valid_messages(decode_feed(feed)), S.DETECTION, feed.count())
    messages = dealt.dropDuplicates([S.DETECTION, "feed_partition", "feed_offset"])
    return (
        messages.groupBy(S.DETECTION)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
        .where(F.col("copies") >= 2)
        .withColumn("spread_seconds", seconds_between("last_published", "first_published"))
    )


LATE_AFTER_SECONDS = 600


def publish_delay_profile(feed: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC event day: valid messages, those published over ``late_after`` s late, worst delay."""
    messages = one_per_message(valid_messages(decode_feed(feed)))
    delay = (F.unix_micros("published_at") / F.lit(1_000_000.0)) - F.col(S.DETECTED_AT)
    return (
        messages.withColumn("event_date", utc_date(S.DETECTED_AT))
        .withColumn("_delay", delay)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.when(F.col("_delay") > late_after, 1).otherwise(0)).cast("bigint").alias("late_messages"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )

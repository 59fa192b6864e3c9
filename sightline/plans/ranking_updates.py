"""What changed in each location's top items, day by day.

The ranking at the end of a UTC day covers every message published by then. A
later copy of a detection with an earlier detection time replaces the copy
counted before, so counts can also fall. The plan follows the counts as
changes: per detection id, then per location and item, and ranks a location
only on days on which one of its counts changed. Its largest intermediate
table holds one row per location, item and such day; detections are reduced
to one row per id and day before they are first shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.operators.ranking import top_n_rows
from sightline.plans.log_audit import PUBLISH_DATE, publish_date
from sightline.plans.top_items import DEFAULT_TOP_X, in_known_locations
from sightline.sources.feed import decode_feed, valid_messages
from sightline.storage import publish_version, read_published

PREVIOUS_RANK = "previous_rank"
UPDATE_COLUMNS = (PUBLISH_DATE, S.LOCATION, S.ITEM, S.RANK, PREVIOUS_RANK)


def count_changes(messages: DataFrame) -> DataFrame:
    """``(publish_date, location, item, delta)``: +1 where an id starts to count, -1 where it stops."""
    # Structs compare nulls first; the flags put them last.
    copy = F.struct(
        F.col(S.DETECTED_AT),
        F.col(S.LOCATION).isNull().alias("no_location"),
        F.col(S.LOCATION),
        F.col(S.ITEM),
    )
    daily = messages.groupBy(S.DETECTION, publish_date().alias(PUBLISH_DATE)).agg(F.min(copy).alias("best"))
    by_day = Window.partitionBy(S.DETECTION).orderBy(PUBLISH_DATE)
    counted = daily.select(
        PUBLISH_DATE,
        F.min("best").over(by_day).alias("now"),
        F.min("best").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    ).where(~F.col("now").eqNullSafe(F.col("before")))
    changes = F.array(
        F.struct(F.col(f"now.{S.LOCATION}"), F.col(f"now.{S.ITEM}"), F.lit(1).alias("delta")),
        F.struct(F.col(f"before.{S.LOCATION}"), F.col(f"before.{S.ITEM}"), F.lit(-1).alias("delta")),
    )
    return counted.select(PUBLISH_DATE, F.inline(changes)).where(F.col(S.ITEM).isNotNull())


def daily_rankings(changes: DataFrame, top_x: int) -> DataFrame:
    """Ranked items per location on each day on which its counts changed, with the next such day."""
    deltas = changes.groupBy(S.LOCATION, S.ITEM, PUBLISH_DATE).agg(F.sum("delta").alias("delta"))
    by_day = Window.partitionBy(S.LOCATION, S.ITEM).orderBy(PUBLISH_DATE)
    counts = deltas.select(
        S.LOCATION, S.ITEM,
        F.sum("delta").over(by_day).alias(S.COUNT),
        F.col(PUBLISH_DATE).alias("since"),
        F.lead(PUBLISH_DATE).over(by_day).alias("until"),
    ).where(F.col(S.COUNT) > 0)
    location_days = Window.partitionBy(S.LOCATION).orderBy(PUBLISH_DATE)
    days = (
        changes.select(S.LOCATION, PUBLISH_DATE).distinct()
        .withColumn("next_date", F.lead(PUBLISH_DATE).over(location_days))
        .groupBy(S.LOCATION).agg(F.collect_list(F.struct(PUBLISH_DATE, "next_date")).alias("days"))
    )
    in_force = F.filter(
        "days",
        lambda d: (d[PUBLISH_DATE] >= F.col("since")) & (F.col("until").isNull() | (d[PUBLISH_DATE] < F.col("until"))),
    )
    standing = counts.join(days, on=S.LOCATION).select(S.LOCATION, S.ITEM, S.COUNT, F.inline(in_force))
    return top_n_rows(standing, [S.LOCATION, PUBLISH_DATE], S.ITEM, S.COUNT, top_x, rank=S.RANK)


def ranking_updates(feed: DataFrame, locations: DataFrame, top_x: int = DEFAULT_TOP_X) -> DataFrame:
    """One row per day, known location and item whose rank differs from the day before.

    ``item_rank`` is null for an item that left the top, ``previous_rank`` for
    one that was not in it. Applying all updates up to a day gives its ranking.
    """
    changes = in_known_locations(count_changes(valid_messages(decode_feed(feed))), locations)
    ranked = daily_rankings(changes, top_x)
    none = F.lit(None).cast("int")
    as_new = F.struct(F.col(PUBLISH_DATE), F.col(S.RANK), none.alias(PREVIOUS_RANK))
    as_old = F.struct(F.col("next_date").alias(PUBLISH_DATE), none.alias(S.RANK), F.col(S.RANK).alias(PREVIOUS_RANK))
    return (
        ranked.select(S.LOCATION, S.ITEM, F.inline(F.array(as_new, as_old)))
        .where(F.col(PUBLISH_DATE).isNotNull())
        .groupBy(PUBLISH_DATE, S.LOCATION, S.ITEM)
        .agg(F.max(S.RANK).alias(S.RANK), F.max(PREVIOUS_RANK).alias(PREVIOUS_RANK))
        .where(~F.col(S.RANK).eqNullSafe(F.col(PREVIOUS_RANK)))
        .select(*UPDATE_COLUMNS)
    )


def publish_ranking_updates(feed: DataFrame, locations: DataFrame, root: str, top_x: int = DEFAULT_TOP_X) -> str:
    """Write the updates as a new version of the table under ``root``, one folder per day.

    The new version replaces the old one at once, so running it again adds no
    update twice.
    """
    return publish_version(ranking_updates(feed, locations, top_x), root, partition_by=(PUBLISH_DATE,))


def read_ranking_updates(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the updates."""
    return read_published(spark, root).select(*UPDATE_COLUMNS)

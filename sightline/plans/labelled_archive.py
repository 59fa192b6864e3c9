"""An archive of detections with the location label in force when they were published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import schemas as S
from sightline.functions.columns import utc_date
from sightline.operators.joins import enrich, one_row_per_key
from sightline.plans.dimension import UPSERT, known_changes
from sightline.plans.log_audit import kept_messages
from sightline.sources.feed import decode_feed, valid_messages
from sightline.storage import latest_version, publish_version, read_folders
from sightline.streaming.archive import deal_by_folder

EVENT_DATE = "event_date"
LABELLED_SCHEMA = T.StructType(
    [
        T.StructField(S.DETECTION, T.LongType()),
        T.StructField(S.LOCATION, T.LongType()),
        T.StructField(S.LABEL, T.StringType()),
        T.StructField(S.CAMERA, T.LongType()),
        T.StructField(S.ITEM, T.StringType()),
        T.StructField(S.DETECTED_AT, T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField(EVENT_DATE, T.DateType()),
    ]
)


def label_history(locations: DataFrame, changes: DataFrame) -> DataFrame:
    """``(location, label, since, until)``: when each listed label was in force.

    The base dimension holds from the start (``since`` null) until an id's
    first change; ``until`` is null for the label that still holds. Times in
    which an id was deleted have no row.
    """
    base = one_row_per_key(locations, S.LOCATION, S.LABEL).select(
        S.LOCATION, S.LABEL, F.lit(UPSERT).alias("change_type"),
        F.lit(None).cast("timestamp").alias("since"), F.lit(None).cast("bigint").alias("change_id"),
    )
    later = known_changes(changes).where(F.col(S.LOCATION).isNotNull()).select(
        S.LOCATION, S.LABEL, "change_type", F.col("changed_at").alias("since"), "change_id"
    )
    in_order = Window.partitionBy(S.LOCATION).orderBy(F.col("since").asc_nulls_first(), F.col("change_id"))
    steps = base.unionByName(later).withColumn("until", F.lead("since").over(in_order))
    return steps.where(F.col("change_type") == UPSERT).select(S.LOCATION, S.LABEL, "since", "until")


def labelled_detections(feed: DataFrame, locations: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per detection id of the log: its earliest copy, labelled as of its publish time.

    Detections whose location is null, or was not listed then, are left out.
    The periods of an id do not overlap, so at most one matches.
    """
    kept = kept_messages(valid_messages(decode_feed(feed)))
    published = F.col("published_at")
    then = (F.col("since").isNull() | (F.col("since") <= published)) & (
        F.col("until").isNull() | (published < F.col("until"))
    )
    labelled = enrich(kept, label_history(locations, changes), S.LOCATION).where(then)
    return labelled.withColumn(EVENT_DATE, utc_date(S.DETECTED_AT)).select(*LABELLED_SCHEMA.fieldNames())


def write_labelled_archive(feed: DataFrame, locations: DataFrame, changes: DataFrame, root: str) -> str:
    """Replace the archive under ``root``: folders by event date, then location.

    All tasks share the folders, since creating them takes longer than writing
    their rows; a hot folder is split over several files.
    """
    rows = labelled_detections(feed, locations, changes).persist()
    try:
        return publish_version(deal_by_folder(rows, S.DETECTED_AT), root, partition_by=(EVENT_DATE, S.LOCATION))
    finally:
        rows.unpersist()


def read_labelled_archive(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete archive."""
    version = latest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], LABELLED_SCHEMA)
    return read_folders(spark, LABELLED_SCHEMA, version, [version]).select(*LABELLED_SCHEMA.fieldNames())

"""Every report and job of the package, runnable over a folder of tables.

Each function takes a session and a folder holding one ``<table>.parquet``
per table (``detections``, ``locations``, ``location_changes``,
``detection_feed``) and returns its result as a DataFrame. Jobs that write
(files, versions, streams) work in a fresh folder under the cluster's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions.columns import utc_date
from sightline.live_table import LiveTable
from sightline.operators.counts import count_by
from sightline.operators.joins import enrich, one_row_per_key
from sightline.operators.ranking import flatten_ranked as flatten_lists
from sightline.operators.ranking import ordered_preview, top_n_lists
from sightline.plans import (
    backfill,
    dimension,
    item_names,
    labelled_archive,
    load,
    log_audit,
    log_profile,
    ranking_updates,
    reports,
    trends,
    top_items as ranking,
)
from sightline.plans.job import run_top_items_job
from sightline.sources.feed import decode_feed, quarantined, valid_messages
from sightline.sources.parquet import write_parquet, write_sorted_within_files
from sightline.sources.tables import (
    read_detections,
    read_feed,
    read_location_changes,
    read_locations,
    table_path,
)
from sightline.storage import read_published, work_dir
from sightline.streaming import archive
from sightline.streaming import job as stream_job
from sightline.streaming.corrections import CHANGELOG_SCHEMA, corrected_counts
from sightline.streaming.dedup import dedup_within_window
from sightline.streaming.enrich import enrich_stream
from sightline.streaming.monitor import late_rows
from sightline.streaming.replay import deliver, deliver_by_day
from sightline.streaming.serving import merge_serving, read_serving
from sightline.streaming.sinks import read_batches
from sightline.streaming.source import read_feed_stream

_log = logging.getLogger(__name__)

# Items kept per location (or overall, or per day) by the rankings.
TOP_X = 5
FEED_TABLE = "detection_feed"
# Event dates (inclusive) re-ranked from the raw archive by archive_replay.
REPLAY_START = dt.date(2026, 4, 2)
REPLAY_END = dt.date(2026, 4, 4)
# When serving_cutover_job replaces the streamed serving table by a rebuild.
CUTOVER = dt.datetime(2026, 4, 5, tzinfo=dt.timezone.utc)
# Streams here run until the log is drained, then stop.
ONCE = {"availableNow": True}


def _detections(spark: SparkSession, tables: str) -> DataFrame:
    return read_detections(spark, table_path(tables, "detections"))


def _locations(spark: SparkSession, tables: str) -> DataFrame:
    return read_locations(spark, table_path(tables, "locations"))


def _changes(spark: SparkSession, tables: str) -> DataFrame:
    return read_location_changes(spark, table_path(tables, "location_changes"))


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_feed(spark, table_path(tables, FEED_TABLE))


def _feed_stream(spark: SparkSession, tables: str) -> DataFrame:
    return read_feed_stream(spark, tables, file_glob=f"{FEED_TABLE}.parquet")


# Batch: the ranking and its forms


def top_items_per_location(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.top_items(_detections(spark, tables), _locations(spark, tables), TOP_X)


def top_items_job(spark: SparkSession, tables: str) -> DataFrame:
    output = f"{work_dir(spark, 'top_items_job')}/output"
    run_top_items_job(
        spark, table_path(tables, "detections"), table_path(tables, "locations"), output, TOP_X
    )
    return spark.read.parquet(output)


def result_projection(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.project_result(top_items_per_location(spark, tables))


def top_items_with_names(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.top_items_with_names(_detections(spark, tables), _locations(spark, tables), TOP_X)


def top_items_salted(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.top_items_salted(_detections(spark, tables), _locations(spark, tables), TOP_X)


def global_top_items(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.global_top_items(_detections(spark, tables), _locations(spark, tables), TOP_X)


def daily_top_items(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.daily_top_items(_detections(spark, tables), _locations(spark, tables), TOP_X)


def daily_item_trend(spark: SparkSession, tables: str) -> DataFrame:
    return trends.daily_item_trend(_detections(spark, tables), _locations(spark, tables))


def top_items_after_refresh(spark: SparkSession, tables: str) -> DataFrame:
    refreshed = dimension.refresh_locations(_locations(spark, tables), _changes(spark, tables))
    return ranking.top_items(_detections(spark, tables), refreshed, TOP_X)


def top_n_per_key(spark: SparkSession, tables: str) -> DataFrame:
    counts = ranking.known_location_counts(_detections(spark, tables), _locations(spark, tables))
    lists = top_n_lists(counts, S.LOCATION, S.ITEM, S.COUNT, TOP_X)
    return lists.select(F.col(S.LOCATION).alias("key"), "members")


def flatten_ranked(spark: SparkSession, tables: str) -> DataFrame:
    lists = top_n_per_key(spark, tables).withColumnRenamed("key", S.LOCATION)
    return flatten_lists(lists, S.LOCATION)


def ranking_report(spark: SparkSession, tables: str) -> DataFrame:
    return ordered_preview(top_items_per_location(spark, tables), [S.LOCATION, S.RANK], 50)


def sorted_partition_write(spark: SparkSession, tables: str) -> DataFrame:
    output = f"{work_dir(spark, 'sorted_partition_write')}/output"
    write_sorted_within_files(top_items_per_location(spark, tables), output, [S.LOCATION, S.RANK])
    return spark.read.parquet(output)


# Batch: building blocks


def scan_detections(spark: SparkSession, tables: str) -> DataFrame:
    return _detections(spark, tables)


def parquet_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    output = f"{work_dir(spark, 'parquet_round_trip')}/detections"
    write_parquet(_detections(spark, tables), output)
    return read_detections(spark, output)


def dedup_earliest(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.earliest_detections(_detections(spark, tables))


def detection_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.detection_counts(_detections(spark, tables))


def detection_counts_salted(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.detection_counts_salted(_detections(spark, tables))


def known_locations(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.known_locations(_locations(spark, tables))


def known_location_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.known_location_counts(_detections(spark, tables), _locations(spark, tables))


def enrich_locations(spark: SparkSession, tables: str, strategy: str = "auto") -> DataFrame:
    labels = one_row_per_key(_locations(spark, tables), S.LOCATION, S.LABEL)
    joined = enrich(_detections(spark, tables), labels, S.LOCATION, strategy)
    return joined.select(*S.DETECTION_COLUMNS, S.LABEL)


def hot_locations(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.hot_locations(_detections(spark, tables), 0.05, fraction=0.1)


def hot_locations_exact(spark: SparkSession, tables: str) -> DataFrame:
    return ranking.hot_locations(_detections(spark, tables), 0.05)


# Batch: dimension upkeep and reports


def location_refresh_job(spark: SparkSession, tables: str) -> DataFrame:
    root = f"{work_dir(spark, 'location_refresh_job')}/locations"
    dimension.publish_locations(_locations(spark, tables), _changes(spark, tables), root)
    return dimension.read_current_locations(spark, root)


def duplicate_detection_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.duplicate_detections(_detections(spark, tables))


def orphan_location_detections(spark: SparkSession, tables: str) -> DataFrame:
    return reports.orphan_location_detections(_detections(spark, tables), _locations(spark, tables))


def detection_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.detection_quality(_detections(spark, tables), _locations(spark, tables))


def duplicate_location_ids(spark: SparkSession, tables: str) -> DataFrame:
    return reports.duplicate_location_ids(_locations(spark, tables))


def location_detection_totals(spark: SparkSession, tables: str) -> DataFrame:
    return reports.location_detection_totals(_detections(spark, tables), _locations(spark, tables))


def retry_window_profile(spark: SparkSession, tables: str) -> DataFrame:
    return reports.retry_window_profile(_feed(spark, tables))


def publish_delay_profile(spark: SparkSession, tables: str) -> DataFrame:
    return reports.publish_delay_profile(_feed(spark, tables))


def serving_backfill(spark: SparkSession, tables: str) -> DataFrame:
    root = f"{work_dir(spark, 'serving_backfill')}/serving"
    backfill.backfill_serving(_feed(spark, tables), _locations(spark, tables), root)
    return read_serving(spark, root)


def feed_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return log_audit.feed_reconciliation(_feed(spark, tables), _locations(spark, tables))


def detector_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    return log_audit.detector_evaluation(_feed(spark, tables))


def camera_silence_report(spark: SparkSession, tables: str) -> DataFrame:
    return log_profile.camera_silences(_feed(spark, tables))


def payload_schema_report(spark: SparkSession, tables: str) -> DataFrame:
    return log_profile.payload_fields(_feed(spark, tables))


def item_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    return item_names.item_name_variants(_detections(spark, tables))


def ranking_updates_job(spark: SparkSession, tables: str) -> DataFrame:
    root = f"{work_dir(spark, 'ranking_updates_job')}/updates"
    ranking_updates.publish_ranking_updates(_feed(spark, tables), _locations(spark, tables), root, TOP_X)
    return ranking_updates.read_ranking_updates(spark, root)


def detections_load_job(spark: SparkSession, tables: str) -> DataFrame:
    root = work_dir(spark, "detections_load_job")
    load.load_detections(
        _detections(spark, tables), _feed(spark, tables), f"{root}/detections", f"{root}/quarantine"
    )
    return read_published(spark, f"{root}/detections")


def joined_archive_job(spark: SparkSession, tables: str) -> DataFrame:
    root = f"{work_dir(spark, 'joined_archive_job')}/archive"
    labelled_archive.write_labelled_archive(
        _feed(spark, tables), _locations(spark, tables), _changes(spark, tables), root
    )
    return labelled_archive.read_labelled_archive(spark, root)


# Streaming


def _sink_to_end(stream: DataFrame, folder: str, name: str) -> DataFrame:
    """Run ``stream`` into a Parquet file sink until the log is drained; read it back."""
    spark = stream.sparkSession
    query = (
        stream.writeStream.queryName(name)
        .format("parquet")
        .option("path", f"{folder}/output")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**ONCE)
        .start()
    )
    for batch, rows, dropped in stream_job.run_counting_drops(query):
        _log.info("%s batch %d: %d input rows, %d dropped as late", name, batch, rows, dropped)
    return spark.read.schema(stream.schema).parquet(f"{folder}/output")


def _layout(spark: SparkSession, name: str) -> stream_job.StreamLayout:
    return stream_job.StreamLayout(work_dir(spark, name))


def stream_scan(spark: SparkSession, tables: str) -> DataFrame:
    decoded = valid_messages(decode_feed(_feed_stream(spark, tables)))
    return _sink_to_end(decoded, work_dir(spark, "stream_scan"), "stream_scan")


def feed_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    refused = quarantined(decode_feed(_feed_stream(spark, tables)))
    return _sink_to_end(refused, work_dir(spark, "feed_quarantine"), "feed_quarantine")


def _streamed(spark: SparkSession, tables: str, name: str) -> stream_job.StreamLayout:
    """Run the whole streaming job until the log is drained."""
    layout = _layout(spark, name)
    queries = stream_job.start_detection_stream(
        lambda: _feed_stream(spark, tables),
        lambda: _locations(spark, tables),
        layout,
        trigger=ONCE,
    )
    stream_job.run_to_end(queries)
    return layout


def stream_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the raw and the joined events; returns the raw ones."""
    layout = _layout(spark, "stream_archive")
    joined = stream_job.start_joined_archive(_feed_stream(spark, tables), lambda: _locations(spark, tables), layout, trigger=ONCE)
    stream_job.run_to_end([joined, stream_job.start_raw_archive(_feed_stream(spark, tables), layout, ONCE)])
    archived = archive.read_archive(spark, layout.raw_archive)
    return archived.select(*archive.RAW_COLUMNS)


def archive_compaction_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the raw archive of a log streamed day by day; the files of each event date before and after."""
    layout = _layout(spark, "archive_compaction_job")
    for _ in deliver_by_day(_feed(spark, tables), layout.root):
        stream = read_feed_stream(spark, f"{layout.root}/log")
        stream_job.run_to_end([stream_job.start_raw_archive(stream, layout, ONCE)])
    return archive.compact_archive(spark, layout.raw_archive)


def archive_replay(spark: SparkSession, tables: str) -> DataFrame:
    layout = _layout(spark, "archive_replay")
    stream_job.run_to_end([stream_job.start_raw_archive(_feed_stream(spark, tables), layout, ONCE)])
    return archive.replay_top_items(
        spark, layout.raw_archive, _locations(spark, tables), REPLAY_START, REPLAY_END, TOP_X
    )


def _deduped_stream(spark: SparkSession, tables: str) -> DataFrame:
    decoded = valid_messages(decode_feed(_feed_stream(spark, tables)))
    return dedup_within_window(decoded).select(*S.DETECTION_COLUMNS, "event_time")


def stream_dedup(spark: SparkSession, tables: str) -> DataFrame:
    result = _sink_to_end(_deduped_stream(spark, tables), work_dir(spark, "stream_dedup"), "stream_dedup")
    return result.select(S.DETECTION, S.LOCATION, S.CAMERA, S.ITEM, S.DETECTED_AT)


def stream_dropped_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows behind the dedup watermark, with the log delivered one publish day after another."""
    layout = _layout(spark, "stream_dropped_rows")
    for _ in deliver_by_day(_feed(spark, tables), layout.root):
        stream = read_feed_stream(spark, f"{layout.root}/log")
        stream_job.run_to_end([stream_job.start_late_count(stream, layout, ONCE)])
    return late_rows(spark, layout.lateness)


def stream_enrich(spark: SparkSession, tables: str) -> DataFrame:
    joined = enrich_stream(_deduped_stream(spark, tables), _locations(spark, tables))
    result = _sink_to_end(joined, work_dir(spark, "stream_enrich"), "stream_enrich")
    return result.select(S.DETECTION, S.LOCATION, S.CAMERA, S.ITEM, S.DETECTED_AT, S.LABEL)


def detection_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    return read_serving(spark, _streamed(spark, tables, "detection_stream_job").serving)


def serving_compaction_job(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table merged after each publish day of the log: its rows, and its files before and after."""
    layout = _layout(spark, "serving_compaction_job")
    table, report = LiveTable(spark, layout.serving), []
    for day in deliver_by_day(_feed(spark, tables), layout.root):
        stream = read_feed_stream(spark, f"{layout.root}/log")
        stream_job.run_to_end([stream_job.start_serving(stream, lambda: _locations(spark, tables), layout, trigger=ONCE)])
        before = sum(map(len, table.file_sizes().values()))
        merge_serving(table)
        after = sum(map(len, table.file_sizes().values()))
        report.append((day, read_serving(spark, layout.serving).count(), before, after))
    return spark.createDataFrame(report, "publish_date date, served_rows bigint, files_before bigint, files_after bigint")


def stream_top_items(spark: SparkSession, tables: str) -> DataFrame:
    serving = detection_stream_job(spark, tables)
    return ranking.rank_items(count_by(serving, [S.LOCATION, S.ITEM], S.COUNT), TOP_X).select(
        S.LOCATION, S.RANK, S.ITEM
    )


def stream_enrich_refreshed(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled events, each publish day joined with the dimension as it stood when the day began."""
    layout = _layout(spark, "stream_enrich_refreshed")
    dimension_root = f"{layout.root}/locations"
    locations, changes = _locations(spark, tables), _changes(spark, tables)
    for day in deliver_by_day(_feed(spark, tables), layout.root):
        earlier = changes.where(utc_date(F.unix_seconds("changed_at")) < F.lit(day))
        dimension.publish_locations(locations, earlier, dimension_root)
        query = stream_job.start_serving(
            read_feed_stream(spark, f"{layout.root}/log"),
            lambda: dimension.read_current_locations(spark, dimension_root),
            layout,
            refresh_seconds=0.0,
            trigger=ONCE,
        )
        stream_job.run_to_end([query])
    return read_serving(spark, layout.serving)


def serving_cutover_job(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table after a rebuild replaced it at ``CUTOVER`` and the stream went on.

    The stream keeps its checkpoint over the rebuild, so it still recognises
    repeats of detections that it had published before.
    """
    layout = _layout(spark, "serving_cutover_job")
    log = f"{layout.root}/log"
    feed, locations = _feed(spark, tables), _locations(spark, tables)

    def stream_on() -> None:
        stream = read_feed_stream(spark, log)
        stream_job.run_to_end([stream_job.start_serving(stream, lambda: locations, layout, trigger=ONCE)])

    before = feed.where(F.col("published_at") < F.lit(CUTOVER))
    deliver(before, log)
    stream_on()
    backfill.backfill_serving(before, locations, layout.serving)
    deliver(feed.where(F.col("published_at") >= F.lit(CUTOVER)), log)
    stream_on()
    return read_serving(spark, layout.serving)


def stream_corrected_counts(spark: SparkSession, tables: str) -> DataFrame:
    layout = _layout(spark, "stream_corrected_counts")
    stream_job.run_to_end([stream_job.start_changelog(_feed_stream(spark, tables), layout, trigger=ONCE)])
    return corrected_counts(read_batches(spark, layout.changelog, CHANGELOG_SCHEMA))

"""The file-to-file job, sinks, dimension refresh, versioned publishing and reports."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions.columns import utc_date
from sightline.plans import labelled_archive, reports
from sightline.plans.job import main, parse_args, run_top_items_job
from sightline.sources.feed import decode_feed, quarantined, valid_messages
from sightline.sources.parquet import read_replaced, replace_parquet, write_parquet, write_sorted_within_files
from sightline.sources.tables import MissingColumnsError, read_detections
from sightline.storage import latest_version, publish_version, read_published
from tests.helpers import detections, locations, sightings, sorted_rows


def write_inputs(spark, folder, rows, location_ids):
    a, b = f"{folder}/a", f"{folder}/b"
    sightings(spark, rows).write.parquet(a)
    locations(spark, location_ids).write.parquet(b)
    return a, b


def test_job_replaces_its_output_only_when_it_succeeds(spark, scratch):
    """Rows for a port with two gates; the numbers are made up for this test."""
    gate, quay = 410, 730
    good = [(100 + n, 50 - n, gate, "forklift") for n in range(4)] + [(200, 7, quay, "crane"), (201, 8, quay, "gull")]
    detections_path, locations_path = write_inputs(spark, scratch, good, [gate, quay])
    output = f"{scratch}/ranking"
    run_top_items_job(spark, detections_path, locations_path, output, 2)
    expected = [(gate, 1, "forklift"), (quay, 1, "crane"), (quay, 2, "gull")]
    assert sorted_rows(spark.read.parquet(output)) == expected
    broken = f"{scratch}/broken"
    sightings(spark, [*good, (300, 9, quay, None)]).write.parquet(broken)
    with pytest.raises(Exception, match="item_name is null"):
        run_top_items_job(spark, broken, locations_path, output, 5)
    assert sorted_rows(spark.read.parquet(output)) == expected
    assert sorted(os.listdir(scratch)) == ["a", "b", "broken", "ranking"]


@pytest.mark.parametrize("failing", ["write_parquet", "remove_folder"])
def test_a_result_stays_readable_whatever_step_fails(spark, scratch, monkeypatch, failing):
    from sightline.sources import parquet

    path, old, new = f"{scratch}/result", locations(spark, [1]), locations(spark, [2, 3])
    replace_parquet(old, path)
    real = getattr(parquet, failing)

    def interrupted(*arguments):
        if failing == "write_parquet":  # the old files are gone, the new ones not yet there
            real(arguments[0], path)
            os.remove(f"{path}/_SUCCESS")
            os.remove(glob.glob(f"{path}/*.parquet")[0])
        raise OSError("storage unavailable")

    monkeypatch.setattr(parquet, failing, interrupted)
    with pytest.raises(OSError):
        replace_parquet(new, path)
    assert sorted_rows(read_replaced(spark, path)) == sorted_rows(new)
    monkeypatch.undo()
    replace_parquet(old, path)
    assert sorted_rows(read_replaced(spark, path)) == sorted_rows(spark.read.parquet(path)) == sorted_rows(old)


def test_text_after_the_json_object_is_no_message(spark):
    """Payloads are deliberately corrupted for this test."""
    body = '{"detection_oid": 1, "item_name": "gull", "timestamp_detected": 5}'
    payloads = [body, f" {body} ", f"{body} xyz", body + body, f"{body}]", f"{body}}}", f"{body}, 0", f"{body}] {body}"]
    feed = spark.createDataFrame([(0, n, p) for n, p in enumerate(payloads)], "feed_partition int, feed_offset long, payload string")
    reasons = {r["feed_offset"]: r["reason"] for r in decode_feed(feed.withColumn("published_at", F.timestamp_seconds(F.lit(9)))).collect()}
    assert reasons == {n: None if n < 2 else "not_json" for n in range(len(payloads))}


def test_times_out_of_range_are_null_and_the_message_stays(spark):
    """The same made-up instant in seconds, milliseconds, microseconds and nanoseconds."""
    payloads = [f'{{"detection_oid": {n}, "item_name": "gull", "timestamp_detected": {1775000000 * 1000**n}}}' for n in range(4)]
    feed = spark.createDataFrame([(0, n, p) for n, p in enumerate(payloads)], "feed_partition int, feed_offset long, payload string")
    decoded = valid_messages(decode_feed(feed.withColumn("published_at", F.timestamp_seconds(F.lit(9)))))
    times = decoded.select("feed_offset", F.col("event_time").isNull(), utc_date(S.DETECTED_AT).isNull())
    assert sorted_rows(times) == [(0, False, False), (1, True, True), (2, True, True), (3, True, True)]


def test_job_fails_without_output_on_null_item(spark, scratch):
    a, b = write_inputs(spark, scratch, [(1, 10, 1, None)], [1])
    out = f"{scratch}/out"
    with pytest.raises(Exception, match="item_name is null"):
        run_top_items_job(spark, a, b, out, 5)
    assert not glob.glob(f"{out}/*.parquet")


def test_job_rejects_missing_column_and_bad_x(spark, scratch):
    a = f"{scratch}/a"
    spark.createDataFrame([(1, 2)], "geographical_location_oid bigint, detection_oid bigint").write.parquet(a)
    b = f"{scratch}/b"
    locations(spark, [1]).write.parquet(b)
    with pytest.raises(MissingColumnsError, match="video_camera_oid"):
        run_top_items_job(spark, a, b, f"{scratch}/out", 5)
    with pytest.raises(ValueError):
        run_top_items_job(spark, a, b, f"{scratch}/out", 0)


def test_command_line_requires_all_arguments():
    with pytest.raises(SystemExit):
        parse_args(["--input-a", "a", "--input-b", "b", "--output", "c"])
    with pytest.raises(SystemExit):
        parse_args(["--input-a", "a", "--input-b", "b", "--output", "c", "--top-x", "0"])
    args = parse_args(["--input-a", "a", "--input-b", "b", "--output", "c", "--top-x", "10"])
    assert (args.input_a, args.input_b, args.output, args.top_x) == ("a", "b", "c", 10)


def test_command_line_stops_the_session_on_failure():
    class BrokenSession:
        stopped = False

        @property
        def read(self):
            raise RuntimeError("storage unavailable")

        def stop(self):
            BrokenSession.stopped = True

    with pytest.raises(RuntimeError):
        main(["--input-a", "a", "--input-b", "b", "--output", "c", "--top-x", "5"], session=BrokenSession)
    assert BrokenSession.stopped


def test_scan_keeps_rows_drops_extra_columns(spark, scratch):
    path = f"{scratch}/d"
    df = detections(spark, [(1, 2, 3, " Café ", 4), (1, 2, 3, " Café ", 4), (None, None, None, None, None)])
    df.withColumn("extra", df[S.ITEM]).write.parquet(path)
    scanned = read_detections(spark, path)
    assert scanned.columns == list(S.DETECTION_COLUMNS)
    assert sorted_rows(scanned) == sorted_rows(df)


def test_parquet_round_trip_is_exact_and_repeatable(spark, scratch):
    long_name = "ж" * 5000
    rows = [(1, 2, 3, long_name, 4), (1, 2, 3, long_name, 4), (None, None, None, None, None), (5, 6, 7, "é \U0001f600", 8)]
    df = detections(spark, rows)
    out = f"{scratch}/round"
    write_parquet(df, out)
    write_parquet(df, out)
    back = read_detections(spark, out)
    assert sorted_rows(back) == sorted_rows(df)
    assert back.dtypes == df.dtypes


def test_sorted_write_orders_rows_inside_each_file(spark, scratch):
    df = spark.createDataFrame(
        [(loc, rank, f"i{loc}-{rank}") for loc in range(30, 0, -1) for rank in (3, 1, 2)],
        "geographical_location_oid bigint, item_rank int, item_name string",
    ).repartition(4)
    out = f"{scratch}/sorted"
    write_sorted_within_files(df, out, [S.LOCATION, S.RANK])
    files = glob.glob(f"{out}/*.parquet")
    assert files
    for name in files:
        keys = [(r[S.LOCATION], r[S.RANK]) for r in pq.read_table(name).to_pylist()]
        assert keys == sorted(keys)
    assert sorted_rows(spark.read.parquet(out)) == sorted_rows(df)


CHANGE_DDL = "change_id bigint, geographical_location_oid bigint, geographical_location string, change_type string, changed_at timestamp"


def test_publish_version_reads_newest_complete(spark, scratch):
    root = f"{scratch}/dim"
    df1 = locations(spark, [1])
    df2 = locations(spark, [1, 2])
    publish_version(df1, root)
    second = publish_version(df2, root)
    os.makedirs(f"{root}/version=99999999999999999")
    assert latest_version(spark, root).endswith(second.rsplit("/", 1)[1])
    assert read_published(spark, root).count() == 2


def test_duplicate_report_and_quality_checks(spark):
    rows = [(1, 10, 1, "car"), (1, 10, 1, "car"), (1, 12, 2, "car"), (2, 5, None, None), (2, 5, None, None),
            (3, 1, 1, " pad"), (None, 1, 1, "x"), (None, None, 7, "y")]
    df = sightings(spark, rows)
    report = {r[S.DETECTION]: tuple(r)[1:] for r in reports.duplicate_detections(df).collect()}
    assert report == {1: (3, 2, 10, 12, True), 2: (2, 1, 5, 5, False)}
    quality = dict(tuple(r) for r in reports.detection_quality(df, locations(spark, [1, 2])).collect())
    assert quality == {
        "null_detection_oid": 2, "null_location": 2, "null_timestamp": 1, "null_item": 2,
        "padded_item": 1, "unknown_location": 1, "repeated_copy": 3,
    }


def test_feed_decoding_reasons(spark):
    import datetime as dt

    # Made-up log messages for the test, one per decoding outcome.
    payloads = [
        '{"detection_oid": 1, "geographical_location_oid": 2, "video_camera_oid": 3, "item_name": "car", "timestamp_detected": 100}',
        '{"timestamp_detected":100,"item_name":"caf\\u00e9","detection_oid":2,"confidence":0.5}',
        '{"detection_oid": 3, "geographical_location_oid": null, "item_name": "a", "timestamp_detected": 100}',
        None,
        '{"detection_oid": 4, "item_name": "a", "timestamp_d',
        "not json at all",
        "[1, 2]",
        '{"detection_oid": 5, "item_name": "a"}',
        '{"detection_oid": null, "item_name": "a", "timestamp_detected": 1}',
        '{"detection_oid": "6", "item_name": "a", "timestamp_detected": 1}',
        '{"detection_oid": 7, "item_name": 5, "timestamp_detected": 1}',
        '{"detection_oid": 8, "item_name": "a", "timestamp_detected": 1.5}',
        '{"detection_oid": 9, "item_name": "a", "timestamp_detected": 1, "video_camera_oid": "x"}',
    ]
    at = dt.datetime(2026, 4, 1)
    feed = spark.createDataFrame([(0, i, at, None, p) for i, p in enumerate(payloads)], S.FEED_SCHEMA)
    decoded = decode_feed(feed)
    reasons = [r["reason"] for r in decoded.orderBy("feed_offset").collect()]
    assert reasons == [None, None, None, "null_payload", "not_json", "not_json", "not_json", "missing_field",
                       "missing_field", "wrong_type", "wrong_type", "wrong_type", "wrong_type"]
    valid = {r[S.DETECTION]: (r[S.LOCATION], r[S.CAMERA], r[S.ITEM], r[S.DETECTED_AT]) for r in valid_messages(decoded).collect()}
    assert valid == {1: (2, 3, "car", 100), 2: (None, None, "café", 100), 3: (None, None, "a", 100)}
    assert quarantined(decoded).count() + valid_messages(decoded).count() == len(payloads)


def test_log_profiles_count_a_message_once(spark):
    import datetime as dt

    # Made-up log messages for the test: id 1 sent twice (one delivered twice), id 2 once and late.
    t0 = 1_775_001_600

    def at(seconds):
        return dt.datetime.fromtimestamp(t0 + seconds, dt.timezone.utc)

    body = '{{"detection_oid": {}, "item_name": "a", "timestamp_detected": {}}}'
    rows = [
        (0, 1, at(5), None, body.format(1, t0)),
        (0, 1, at(5), None, body.format(1, t0)),
        (1, 7, at(65), None, body.format(1, t0)),
        (0, 2, at(900), None, body.format(2, t0 + 100)),
        (0, 3, at(1), None, "oops"),
    ]
    feed = spark.createDataFrame(rows, S.FEED_SCHEMA)
    retries = [tuple(r) for r in reports.retry_window_profile(feed).collect()]
    assert [(r[0], r[1], r[4]) for r in retries] == [(1, 2, 60.0)]
    delays = [tuple(r) for r in reports.publish_delay_profile(feed).collect()]
    assert [(str(d), n, late, worst) for d, n, late, worst in delays] == [("2026-04-01", 3, 1, 800.0)]


def test_sorted_partition_write_orders_each_file_on_real_tables(spark):
    from sightline import catalog
    from tests.conftest import tables

    result = catalog.sorted_partition_write(spark, tables("sf0.01"))
    files = result.inputFiles()
    assert files
    for name in files:
        rows = pq.read_table(name.replace("file://", "")).to_pylist()
        keys = [(r[S.LOCATION], r[S.RANK]) for r in rows]
        assert keys == sorted(keys)


def test_all_tasks_share_the_folders_of_the_labelled_archive(spark, scratch):
    # Messages made up for the test: one detection in each of 40 places.
    rows = spark.range(40).select(
        F.lit(0).alias("feed_partition"), F.col("id").alias("feed_offset"), F.timestamp_seconds(F.lit(1_775_001_605)).alias("published_at"),
        F.lit(None).cast("string").alias("message_key"),
        F.format_string('{"detection_oid":%d,"geographical_location_oid":%d,"item_name":"car","timestamp_detected":1775001600}', "id", "id").alias("payload"),
    )
    changes = spark.createDataFrame([], f"change_id long, change_type string, {S.LOCATION} long, {S.LABEL} string, changed_at timestamp")
    path = labelled_archive.write_labelled_archive(rows, locations(spark, range(40)), changes, scratch)
    files = glob.glob(f"{path}/*/*/*.parquet")
    assert len(files) == 40 and len({os.path.basename(f) for f in files}) > 1
    assert labelled_archive.read_labelled_archive(spark, scratch).count() == 40

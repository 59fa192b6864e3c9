"""Dropping repeated detection ids within an event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sightline import schemas as S
from sightline.sources.feed import watermark_time

DEFAULT_DELAY = "10 minutes"
_SEEN = "_seen_at"

#: Fewest parts that a stream's state is split into, where the session's setting allows as many.
#: A checkpoint keeps its number, so a stream that starts on a small cluster can still grow.
LEAST_STATE_PARTITIONS = 24
_PARTITIONS = "spark.sql.shuffle.partitions"

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_seconds(delay: str) -> int:
    """Seconds in an interval written like ``"10 minutes"``."""
    amount, unit = delay.split()
    return int(float(amount) * _UNIT_SECONDS[unit.rstrip("s")])


def dedup_within_window(
    messages: DataFrame,
    key: str = S.DETECTION,
    delay: str = DEFAULT_DELAY,
) -> DataFrame:
    """Keep the first copy of each ``key`` to arrive; drop later copies within ``delay``.

    State for a key is kept until the watermark (latest event time seen minus
    ``delay``) passes the key's event time plus ``delay``, so it stays bounded
    by the retry window. Both times are
    :func:`~sightline.sources.feed.watermark_time`. Spark reports rows its operator drops as late in
    ``numRowsDroppedByWatermark`` of the query progress (see
    :func:`sightline.streaming.job.run_counting_drops`). On Spark 4.1 this
    operator passes a row that arrives behind the watermark on instead of
    dropping it; if its id's state has already expired, the id is emitted
    again. Those repeats are the price of bounded state, and
    :func:`sightline.plans.reports.retry_window_profile` shows how often ids
    are re-sent beyond the window.

    The first copy to arrive wins, not the earliest timestamp; the changelog
    of :mod:`sightline.streaming.corrections` handles corrections that
    arrive later with an earlier time.
    """
    seen = messages.withColumn(_SEEN, watermark_time()).withWatermark(_SEEN, delay)
    return seen.dropDuplicatesWithinWatermark([key]).drop(_SEEN)


def state_partitions(spark: SparkSession) -> int:
    """Parts for a stream's state: two per core, and no more than the session's shuffles have."""
    enough = max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    return min(int(spark.conf.get(_PARTITIONS)), enough)


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state has :func:`state_partitions` parts.

    In every micro-batch each part writes files to the checkpoint, even if it
    has no rows, so the hundreds of parts that suit a large batch shuffle cost
    a stream more time than its rows do.
    """
    usual = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, state_partitions(spark))
    try:
        return writer.start()
    finally:
        spark.conf.set(_PARTITIONS, usual)

"""How many log rows arrive behind the dedup watermark, per micro-batch.

The dedup keeps state for an id only while the watermark (the largest event
time of earlier micro-batches minus the retry window) has not passed it. A
row whose event time is already behind the watermark when it arrives can no
longer be recognised as a repeat, and a drop-late policy would discard it.
Spark 4.1's within-watermark dedup does not count such rows, so the ingest
query counts them itself: per micro-batch, the rows behind the watermark that
Spark would compute, and the batch's largest event time. Both are written to
a small table, so the count survives restarts of the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.sources.feed import watermark_time
from sightline.streaming.sinks import BATCH_ID, FIRST_RUN, RUN, read_batches, write_batch

# Times are kept as epoch microseconds, so no time zone is involved.
MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("input_rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("watermark_us", T.LongType()),
        T.StructField("max_event_us", T.LongType()),
    ]
)


class LatenessMonitor:
    """Counts rows behind the watermark in each micro-batch of valid messages."""

    def __init__(self, root: str, delay_seconds: int, run: str = FIRST_RUN):
        self.root = root
        self.run = run
        self.delay_us = int(delay_seconds) * 1_000_000
        self._max_event_us: int | None = None
        self._resumed = False

    def _resume(self, spark: SparkSession, batch_id: int) -> None:
        if self._resumed:
            return
        self._resumed = True
        earlier = read_batches(spark, self.root, MONITOR_SCHEMA, with_batch_id=True)
        row = earlier.where((F.col(RUN) == self.run) & (F.col(BATCH_ID) < batch_id)).agg(F.max("max_event_us").alias("m")).first()
        self._max_event_us = row["m"] if row else None

    def record(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        self._resume(spark, batch_id)
        watermark = None if self._max_event_us is None else self._max_event_us - self.delay_us
        event_us = F.unix_micros(watermark_time())
        late = F.lit(False) if watermark is None else event_us < F.lit(watermark)
        stats = messages.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count(F.when(late, 1)).alias("late_rows"),
            F.max(event_us).alias("max_event_us"),
        ).first()
        newest = stats["max_event_us"]
        if newest is not None and (self._max_event_us is None or newest > self._max_event_us):
            self._max_event_us = int(newest)
        row = (int(stats["input_rows"]), int(stats["late_rows"]), watermark, newest)
        write_batch(spark.createDataFrame([row], MONITOR_SCHEMA), self.root, batch_id, run=self.run)


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch: ``batch_id``, input rows, rows behind the watermark, the watermark."""
    rows = read_batches(spark, root, MONITOR_SCHEMA, with_batch_id=True)
    return rows.select(BATCH_ID, "input_rows", "late_rows", F.timestamp_micros("watermark_us").alias("watermark"))

"""Earliest-copy count corrections on a stream.

Each detection id counts once, for the location and item of its earliest copy
(smallest time; ties by location, item, camera; nulls last). When a copy arrives
that is earlier than the one counted, the changelog gets ``-1`` for the old
(location, item) and ``+1`` for the new one. Summing it gives the counts.

The changelog is its own state: the copy that an id counts with is its earliest
``+1`` row. A micro-batch joins its ids with the batches written within the retry
window and writes the ids that it changes, nothing else. Its result depends on
earlier batches only, so a batch that is run again writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import schemas as S
from sightline.plans.top_items import earliest_detections
from sightline.sources.feed import watermark_time
from sightline.streaming.sinks import BATCH_ID, FIRST_RUN, RUN, batch_path, read_batches, write_batch

DELTA = "delta"
SEEN = "seen_at"

CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField(S.DETECTION, T.LongType()),
        T.StructField(S.LOCATION, T.LongType()),
        T.StructField(S.ITEM, T.StringType()),
        T.StructField(S.CAMERA, T.LongType()),
        T.StructField(S.DETECTED_AT, T.LongType()),
        T.StructField(SEEN, T.TimestampType()),
        T.StructField(DELTA, T.LongType()),
    ]
)
_COPY = [name for name in CHANGELOG_SCHEMA.fieldNames() if name != DELTA]


def _rank(copy: Column) -> Column:
    """What decides between two copies of an id; nulls come last."""
    parts = (copy[name] for name in (S.DETECTED_AT, S.LOCATION, S.ITEM, S.CAMERA))
    return F.struct(*(part for value in parts for part in (value.isNull(), value)))


def corrections(messages: DataFrame, counted: DataFrame) -> DataFrame:
    """Changelog rows for new ``messages``, given the ``+1`` rows ``counted`` so far.

    A new copy is remembered as long as the one it replaces, so the copy that
    an id counts with is never forgotten before an earlier entry of that id.
    """
    new = earliest_detections(messages.withColumn(SEEN, watermark_time()).select(*_COPY))
    old = earliest_detections(counted.select(*_COPY))
    pairs = new.select(S.DETECTION, F.struct(*_COPY).alias("new")).join(
        old.select(S.DETECTION, F.struct(*_COPY).alias("old")), S.DETECTION, "left"
    )
    changed = pairs.where(F.col("old").isNull() | (_rank(F.col("new")) < _rank(F.col("old"))))
    seen = F.greatest(F.col("new")[SEEN], F.col("old")[SEEN])
    added = F.col("new").withField(SEEN, seen).withField(DELTA, F.lit(1).cast("long"))
    taken_back = F.col("old").withField(DELTA, F.lit(-1).cast("long"))
    return changed.select(F.inline(F.filter(F.array(added, taken_back), lambda entry: entry.isNotNull())))


class Changelog:
    """Writes the corrections of one stream; ids are recognised for at least ``delay_seconds``."""

    def __init__(self, root: str, delay_seconds: int, run: str = FIRST_RUN):
        self.root = root
        self.run = run
        self.delay_us = int(delay_seconds) * 1_000_000
        self._newest: dict[int, int] | None = None

    def _newest_of(self, rows: DataFrame) -> dict[int, int]:
        """The latest time seen in each batch that holds rows, in epoch microseconds."""
        return dict(rows.groupBy(BATCH_ID).agg(F.max(F.unix_micros(SEEN))).collect())

    def _counted(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """``+1`` rows of earlier batches that reach into the retry window."""
        if self._newest is None:
            stored = read_batches(spark, self.root, CHANGELOG_SCHEMA, with_batch_id=True)
            self._newest = self._newest_of(stored.where((F.col(RUN) == self.run) & (F.col(BATCH_ID) < batch_id)))
        # the watermark is one delay behind the newest time, and ids stay for another one
        if not self._newest:
            return spark.createDataFrame([], CHANGELOG_SCHEMA)
        start = max(self._newest.values()) - 2 * self.delay_us
        self._newest = {batch: newest for batch, newest in self._newest.items() if newest >= start}
        paths = [batch_path(self.root, batch, self.run) for batch in sorted(self._newest)]
        return spark.read.schema(CHANGELOG_SCHEMA).parquet(*paths).where(F.col(DELTA) == 1)

    def write(self, messages: DataFrame, batch_id: int) -> None:
        """Write the corrections that one micro-batch of valid messages causes."""
        spark = messages.sparkSession
        write_batch(corrections(messages, self._counted(spark, batch_id)), self.root, batch_id, run=self.run)
        written = spark.read.schema(CHANGELOG_SCHEMA).parquet(batch_path(self.root, batch_id, self.run))
        self._newest |= self._newest_of(written.withColumn(BATCH_ID, F.lit(batch_id)))


def corrected_counts(changelog: DataFrame) -> DataFrame:
    """Running counts per (location, item): the summed changelog, zero sums left out."""
    return (
        changelog.groupBy(S.LOCATION, S.ITEM)
        .agg(F.sum(DELTA).cast("bigint").alias(S.COUNT))
        .where(F.col(S.COUNT) != 0)
    )

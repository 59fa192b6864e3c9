"""Keep the lowest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW = "_row_in_key"
#: Rows that a task groups by key at once; about 200 bytes each in memory.
ROWS_PER_TASK = 1_000_000


def deal_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Bring the rows of each ``key`` together, in more tasks the more ``rows`` there are.

    The session's number of shuffle partitions is fixed, so a task's memory
    would grow with the table.
    """
    tasks = ceil(rows / ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, key) if tasks > usual else df.repartition(key)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row per distinct ``keys``: the first in ``order``.

    Null keys form one group, as in SQL grouping. ``order`` should be total
    (end with enough tie-breaks) for the choice to be deterministic.

    Planned as ``row_number() = 1`` over the key, which Spark turns into a
    partial ``WindowGroupLimit`` before the shuffle: each map task already
    keeps only its best row per key, so a key holding a large share of the
    rows (null ids, say) reaches the reducer as one row per map task, not as
    one huge group.
    """
    if not keys:
        raise ValueError("keep_first needs at least one key column")
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_ROW, F.row_number().over(window)).where(F.col(_ROW) == 1).drop(_ROW)

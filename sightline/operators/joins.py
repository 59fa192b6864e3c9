"""Joins with a dimension: allow-list filters and label enrichment.

A dimension side is broadcast only after its size has been measured and
found under a bound; beyond the bound the join is left to a shuffle
strategy (sort-merge by default), which adaptive execution can still split
when a key is skewed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_log = logging.getLogger(__name__)

# Largest dimension (estimated bytes) that is broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

JOIN_STRATEGIES = ("auto", "broadcast", "merge", "shuffle_hash")


def estimated_bytes(df: DataFrame) -> int:
    """Rows times fixed widths plus the UTF-8 bytes of every string (one pass)."""
    fixed = 0
    strings = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            strings.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            fixed += 8
    aggs = [F.count(F.lit(1)).alias("rows")]
    if strings:
        aggs.append(F.sum(sum(strings[1:], strings[0])).alias("text"))
    row = df.agg(*aggs).first()
    text = (row["text"] or 0) if strings else 0
    return int(row["rows"]) * (fixed + 16) + int(text)


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` is small enough to ship to every executor."""
    return estimated_bytes(df) <= max_bytes


def _side(dim: DataFrame, strategy: str, max_bytes: int) -> DataFrame:
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {JOIN_STRATEGIES}")
    if strategy in ("auto", "broadcast"):
        if fits_broadcast(dim, max_bytes):
            return F.broadcast(dim)
        if strategy == "broadcast":
            _log.warning("dimension over %d bytes: sort-merge join instead of broadcast", max_bytes)
        return dim.hint("merge")
    return dim.hint(strategy)


def distinct_keys(dim: DataFrame, key: str) -> DataFrame:
    """The distinct non-null keys a dimension lists."""
    return dim.select(key).where(F.col(key).isNotNull()).distinct()


def keep_listed(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    strategy: str = "auto",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Rows of ``df`` whose ``key`` is listed in ``keys`` (left semi join).

    Repeated keys never multiply rows; a null key never matches.
    """
    return df.join(_side(keys, strategy, max_bytes), on=key, how="left_semi")


def drop_listed(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    strategy: str = "auto",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not listed in ``keys`` (left anti join).

    Rows with a null ``key`` are kept; filter them first if they are unwanted.
    """
    return df.join(_side(keys, strategy, max_bytes), on=key, how="left_anti")


def one_row_per_key(dim: DataFrame, key: str, value: str) -> DataFrame:
    """One row per non-null key, with the smallest non-null value listed for it.

    Joining a dimension that lists a key twice would otherwise repeat facts.
    """
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))


def enrich(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    strategy: str = "auto",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Inner equi join of ``facts`` with a dimension holding one row per key.

    ``strategy`` is ``auto`` or ``broadcast`` (broadcast hash join when the
    dimension measures under ``max_bytes``, sort-merge otherwise), ``merge``
    (sort-merge) or ``shuffle_hash``. All give the same rows.
    """
    return facts.join(_side(dim, strategy, max_bytes), on=key, how="inner")

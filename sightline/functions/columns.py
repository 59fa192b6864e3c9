"""Scalar column helpers: orderings, UTC calendar dates, salts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# The first and last second of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascending(*cols: str | Column) -> list[Column]:
    """Ascending sort keys with nulls last (Spark's default puts them first)."""
    return [_col(c).asc_nulls_last() for c in cols]


def descending(*cols: str | Column) -> list[Column]:
    """Descending sort keys with nulls last."""
    return [_col(c).desc_nulls_last() for c in cols]


def epoch_seconds_to_time(seconds: str | Column) -> Column:
    """An instant (``TimestampType``) from integer epoch seconds.

    Null outside the years 1 to 9999, as for milliseconds sent as seconds.
    """
    s = _col(seconds)
    return F.when(s.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(s))


def utc_date(seconds: str | Column) -> Column:
    """The UTC calendar date of integer epoch seconds.

    Pure integer arithmetic, so the result does not depend on the session
    time zone (``to_date`` of a timestamp would). Null outside the years 1 to
    9999.
    """
    s = _col(seconds)
    s = F.when(s.between(FIRST_SECOND, LAST_SECOND), s)
    days = ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two timestamps in seconds, as a double, with microseconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def salt(key: str | Column, splits: int) -> Column:
    """A deterministic sub-key in ``[0, splits)`` from a hash of ``key``.

    A hash (not a random number) so that a retried task puts every row in the
    same sub-key as the first attempt did.
    """
    return F.pmod(F.xxhash64(_col(key)), F.lit(splits)).cast("int")

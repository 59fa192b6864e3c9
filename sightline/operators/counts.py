"""Group counts: plain, salted for hot keys, and key shares for finding them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.columns import salt

DEFAULT_SPLITS = 12
_SALT = "_salt"
_HOT = "_hot"


def count_by(df: DataFrame, keys: Sequence[str], name: str = "item_count") -> DataFrame:
    """Rows per distinct ``keys``; null key values form their own groups.

    A partial hash aggregate runs before the shuffle, so each map task sends
    one row per key it saw, however skewed the keys are.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def salted_count(
    df: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    hot_key: str,
    spread_by: str,
    splits: int = DEFAULT_SPLITS,
    name: str = "item_count",
) -> DataFrame:
    """Same result as :func:`count_by`, with hot keys spread over sub-keys.

    Rows whose ``hot_key`` is listed in ``hot`` get a sub-key from a hash of
    ``spread_by`` in ``[0, splits)``; the first aggregate counts per key and
    sub-key, the second sums the sub-counts. ``hot`` is normally a set of keys
    chosen by share (at most ``1 / min_share`` rows); it is broadcast after
    its size has been measured.
    """
    from sightline.operators.joins import fits_broadcast

    if splits < 1:
        raise ValueError(f"splits must be at least 1, got {splits}")
    marks = hot.select(F.col(hot_key).alias(hot_key)).where(F.col(hot_key).isNotNull()).distinct()
    marks = marks.withColumn(_HOT, F.lit(True))
    side = F.broadcast(marks) if fits_broadcast(marks) else marks
    salted = df.join(side, on=hot_key, how="left").withColumn(
        _SALT, F.when(F.col(_HOT), salt(spread_by, splits)).otherwise(F.lit(0))
    )
    partial = salted.groupBy(*keys, _SALT).agg(F.count(F.lit(1)).alias(name))
    return partial.groupBy(*keys).agg(F.sum(name).cast("bigint").alias(name))


def key_shares(df: DataFrame, key: str, name: str = "row_share") -> DataFrame:
    """Each key's share of all rows; null keys count in the total only.

    The total is a scalar subquery over the grouped counts. Null keys are
    dropped by their missing share: a filter on the key itself would reach the
    scan of one side only, and the table would be read twice.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    share = F.when(F.col(key).isNotNull(), (F.col("_rows") / total).cast("double"))
    return counts.select(key, share.alias(name)).where(F.col(name).isNotNull())


def hot_keys(
    df: DataFrame,
    key: str,
    min_share: float = 0.05,
    fraction: float = 1.0,
    seed: int = 42,
    name: str = "row_share",
) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their share.

    With ``fraction < 1`` the shares are estimated from a Bernoulli sample
    of that fraction (cheap on huge inputs; its error shrinks with the
    sample size). The result has at most ``1 / min_share`` rows, which is
    what makes it safe to broadcast.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be in (0, 1], got {min_share}")
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    rows = df.select(key)
    if fraction < 1:
        rows = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    return key_shares(rows, key, name).where(F.col(name) >= F.lit(min_share))

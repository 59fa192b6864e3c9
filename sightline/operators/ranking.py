"""Top-N per key, ranked lists, and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.columns import ascending


def _check_n(n: int) -> None:
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def rank_order(member: str, score: str) -> list[Column]:
    """Score descending, then member ascending by code point, nulls last."""
    return [F.col(score).desc_nulls_last(), F.col(member).asc_nulls_last()]


def top_n_rows(
    df: DataFrame,
    key: str | Sequence[str],
    member: str,
    score: str,
    n: int,
    rank: str = "item_rank",
) -> DataFrame:
    """The best ``n`` members per key, one row each, ranked 1..k without gaps.

    Ties at the cut are broken by member name and never shared; a key with
    fewer than ``n`` members keeps them all; members are not merged, so the
    caller aggregates first. For ``n`` up to Spark's window group limit
    threshold the planner adds a partial top-``n`` before the shuffle, so a
    key with many members costs ``n`` rows per map task.
    """
    _check_n(n)
    window = Window.partitionBy(*_keys(key)).orderBy(*rank_order(member, score))
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= n)


def top_n_lists(
    df: DataFrame,
    key: str | Sequence[str],
    member: str,
    score: str,
    n: int,
    members: str = "members",
) -> DataFrame:
    """One row per key with an array of up to ``n`` (member, score) structs, best first.

    The cut happens before the list is built, so no list grows beyond ``n``.
    """
    ranked = top_n_rows(df, key, member, score, n, rank="_rank")
    entries = F.struct(F.col("_rank"), F.col(member).alias("member"), F.col(score).alias("score"))
    return ranked.groupBy(*_keys(key)).agg(
        F.transform(
            F.array_sort(F.collect_list(entries)),
            lambda e: F.struct(e["member"].alias("member"), e["score"].alias("score")),
        ).alias(members)
    )


def flatten_ranked(
    df: DataFrame,
    key: str | Sequence[str],
    members: str = "members",
    member_name: str = "item_name",
    rank: str = "item_rank",
) -> DataFrame:
    """One row per list element, ranked by its position (from 1); scores dropped.

    The list order is trusted, not re-sorted; an empty or null list gives no rows.
    """
    exploded = df.select(*_keys(key), F.posexplode(members).alias("_pos", "_entry"))
    return exploded.select(
        *_keys(key),
        (F.col("_pos") + 1).cast("int").alias(rank),
        F.col("_entry.member").alias(member_name),
    )


def ordered_preview(df: DataFrame, by: Sequence[str], limit: int | None = None) -> DataFrame:
    """Rows sorted by ``by`` ascending (nulls last), optionally only the first ``limit``.

    With a limit Spark plans a distributed top-k (``TakeOrderedAndProject``):
    each task keeps its best ``limit`` rows and only those are merged.
    """
    ordered = df.orderBy(*ascending(*by))
    if limit is None:
        return ordered
    _check_n(limit)
    return ordered.limit(limit)

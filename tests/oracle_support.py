"""Comparing Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("detections", "locations", "location_changes", "detection_feed")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    relation = con.sql(sql)
    return list(relation.columns), relation.fetchall()


def normalize(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, bool):
        return bool(value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(normalize(tuple(r)) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    columns, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = spark_rows(spark_df)
    if ordered:
        assert [normalize(r) for r in got] == [normalize(r) for r in expected]
        return
    got_set, expected_set = as_multiset(got), as_multiset(expected)
    missing = expected_set - got_set
    extra = got_set - expected_set
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing e.g. {list(missing.items())[:3]}; extra e.g. {list(extra.items())[:3]}"
    )

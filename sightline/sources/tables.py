"""Parquet readers that check required columns and drop the others.

Selecting only the required columns lets Catalyst prune the rest at the scan
(``ReadSchema`` lists only what a job uses), and a missing column fails at
read time with its name rather than deep inside a plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sightline import schemas as S


class MissingColumnsError(ValueError):
    """A Parquet input lacks columns a job requires."""


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: Sequence[str], what: str) -> DataFrame:
    """Keep exactly ``required`` columns, failing with the names of absent ones."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df.select(*required)


def read_checked(spark: SparkSession, path: str, required: Sequence[str], what: str) -> DataFrame:
    return require_columns(spark.read.parquet(path), required, what)


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    """Detections: five columns, every stored row kept as it is."""
    return read_checked(spark, path, S.DETECTION_COLUMNS, "detections input")


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """The location dimension: id and label."""
    return read_checked(spark, path, S.LOCATION_COLUMNS, "locations input")


def read_location_changes(spark: SparkSession, path: str) -> DataFrame:
    """The change feed of the location dimension."""
    return read_checked(spark, path, S.CHANGE_COLUMNS, "location changes input")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The detection log as a static table (for backfills and profiles)."""
    return read_checked(spark, path, S.FEED_COLUMNS, "detection log")

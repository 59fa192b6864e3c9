"""Parquet sinks."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.columns import ascending
from sightline.storage import COMPLETE, complete_folders, path_exists, remove_folder

STAGED = ".staged-"


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with ``df`` as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def replace_parquet(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` once all of ``df`` has been computed.

    The rows are first written to a folder beside it, which is deleted when
    ``path`` holds them too. Whatever step fails, one of the two folders is
    complete: :func:`read_replaced` reads the old rows or the new ones.
    """
    staged = f"{path.rstrip('/')}{STAGED}{time.time_ns()}"
    spark = df.sparkSession
    try:
        df.write.parquet(staged)
    except BaseException:
        remove_folder(spark, staged)
        raise
    write_parquet(spark.read.schema(df.schema).parquet(staged), path)
    remove_folder(spark, staged)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The rows that :func:`replace_parquet` last put at ``path``, even if it was interrupted."""
    staged = complete_folders(spark, f"{path.rstrip('/')}{STAGED}*")
    whole = path_exists(spark, f"{path}/{COMPLETE}") or not staged
    return spark.read.parquet(path if whole else staged[-1])


def write_sorted_within_files(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace ``path`` with ``df``, each file sorted by ``by``.

    ``sortWithinPartitions`` sorts every task's rows locally: no range
    shuffle, no global order. Each task writes its sorted rows as one file.
    """
    df.sortWithinPartitions(*ascending(*by)).write.mode("overwrite").parquet(path)

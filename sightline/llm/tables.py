"""Small helpers shared by the operators: stored intermediate tables and column checks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sightline import storage


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the work behind the stored table.
    """
    path = storage.work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require(df: DataFrame, *columns: str) -> None:
    """Raise ValueError naming the columns that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")

"""Where jobs put the folders they create, and versioned publishing.

Jobs that need a working folder (stream checkpoints, serving tables, staged
outputs) take it from the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting. Nothing is written to a machine-local
temporary folder: on a cluster those disappear with the executor.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The file that Spark adds to a folder when all of its files are there.
COMPLETE = "_SUCCESS"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the folder given to ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of ``name``."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/sightline/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as Hadoop's own object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has made."""
    fs, jpath = hadoop_fs(spark, path)
    fs.delete(jpath, True)


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a Hadoop glob pattern that Spark has finished writing, by name."""
    fs, jpath = hadoop_fs(spark, f"{pattern}/{COMPLETE}")
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(jpath) or [])


def read_folders(spark: SparkSession, schema: T.StructType, root: str, paths: Sequence[str]) -> DataFrame:
    """Parquet rows of ``paths``, all under ``root``, whose names below it give partition columns.

    Spark lists sub-folders with a task each, up to 10,000, and starting a task
    takes far longer than listing a folder. Here each task lists many.
    """
    usual = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(*paths)
    finally:
        spark.conf.set(_LISTING_TASKS, usual)


def publish_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version folder under ``root`` and return its path.

    Versions are folders ``version=<n>`` with increasing ``n``. Spark's file
    committer moves the files into place only when every task has finished and
    then writes ``_SUCCESS``; readers take the newest version that has the
    marker, so a reader never sees a half-written table, and the previous
    version stays readable until the new one is complete.
    """
    version = time.time_ns() // 1000
    path = f"{root.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under ``root``, or None."""
    fs, jpath = hadoop_fs(spark, root)
    if not fs.exists(jpath):
        return None
    best = None
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("version=")):
            continue
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMPLETE)
        if not fs.exists(marker):
            continue
        number = int(name.split("=", 1)[1])
        if best is None or number > best[0]:
            best = (number, status.getPath().toString())
    return None if best is None else best[1]


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the newest complete version written by :func:`publish_version`."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(path)

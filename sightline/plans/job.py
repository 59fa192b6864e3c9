"""The file-to-file ranking job: two Parquet inputs in, one Parquet result out.

Run it with ``spark-submit``::

    spark-submit --py-files sightline.zip sightline/__main__.py \\
        --input-a detections/ --input-b locations/ --output top_items/ --top-x 5

The master, executors and memory come from ``spark-submit``; the job only
builds the plan and writes it.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from sightline.plans.top_items import project_result, top_items
from sightline.sources.parquet import replace_parquet
from sightline.sources.tables import read_detections, read_locations


def run_top_items_job(spark: SparkSession, input_a: str, input_b: str, output: str, top_x: int) -> None:
    """Rank the top ``top_x`` items per known location and replace ``output`` with them.

    Both inputs are checked for their required columns before any work
    starts. The result goes through the typed projection, which fails the job
    if a value is null; ``output`` then keeps what it held before.
    """
    if top_x < 1:
        raise ValueError(f"top_x must be at least 1, got {top_x}")
    detections = read_detections(spark, input_a)
    locations = read_locations(spark, input_b)
    replace_parquet(project_result(top_items(detections, locations, top_x)), output)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="sightline",
        description="Top X detected items per known location, from Parquet to Parquet.",
    )
    parser.add_argument("--input-a", required=True, help="detections Parquet path")
    parser.add_argument("--input-b", required=True, help="locations Parquet path")
    parser.add_argument("--output", required=True, help="output folder, replaced by the result")
    parser.add_argument("--top-x", required=True, type=int, help="items kept per location (at least 1)")
    args = parser.parse_args(argv)
    if args.top_x < 1:
        parser.error("--top-x must be at least 1")
    return args


def main(
    argv: Sequence[str] | None = None,
    session: Callable[[], SparkSession] | None = None,
) -> None:
    """Command-line entry: parse, run, and stop the session even on failure."""
    args = parse_args(argv)
    make = session or (lambda: SparkSession.builder.appName("sightline-top-items").getOrCreate())
    spark = make()
    try:
        run_top_items_job(spark, args.input_a, args.input_b, args.output, args.top_x)
    finally:
        spark.stop()

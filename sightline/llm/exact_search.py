"""Exact search for the vectors with the largest inner products.

A vector-approximation file stores every vector twice: as quantised cells of one
byte per component, and exactly. A first scan of the cells bounds every score and
so the score that a result must reach. A second one reads exact vectors in the
order of their bounds until no other can enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.tables import require, stored

#: Queries sent to the workers at a time.
QUERY_BLOCK = 2048
CELLS = 256


def usable_vector(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


class Grid(NamedTuple):
    """The cells: their lowest value, width and dimensions, and how far a bound in floating point may be off."""

    low: int
    width: int
    size: int
    error: float


def approximation_file(vectors: DataFrame) -> tuple[DataFrame, Grid]:
    """Store (vec_id, cells, vector) and return it with its grid."""
    zero = F.lit(0).cast("long")
    low, high, size = vectors.agg(
        F.min(F.least(zero, F.array_min("vector"))), F.max(F.greatest(zero, F.array_max("vector"))), F.max(F.size("vector"))
    ).first()
    low, high, size = low or 0, high or 0, size or 0
    width = -(-(high - low + 1) // CELLS)
    greatest = (max(high, -low) + width) ** 2 * size
    if greatest >= 1 << 63:
        raise ValueError("inner products of these vectors may exceed 64 bits")
    # sums below 2**52 are exact; each of the size + 2 steps of a larger one rounds by at most 2**-53 of it
    grid = Grid(low, width, size, 0.0 if greatest < 1 << 52 else greatest * (size + 2) * 2.0**-52)

    def quantise(batches):
        for batch in batches:
            exact = _matrix(batch.column(1), size)
            cells = ((exact - low) // width).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in cells], pa.binary()), batch.column(1)], names=["vec_id", "cells", "vector"]
            )

    return stored(vectors.mapInArrow(quantise, "vec_id long, cells binary, vector array<long>"), "approximations"), grid


def _search_block(file: DataFrame, grid: Grid, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The best ``k`` candidates of each part of the file for each query."""
    context, (low, width, size, error) = file.sparkSession.sparkContext, grid
    sent = context.broadcast((ids, queries))
    spread = (width - 1) * np.maximum(queries, 0).sum(1) + error, (width - 1) * np.minimum(queries, 0).sum(1) - error

    def bases(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Each query's score with the lower corner of each vector's cell; its own row gets the least."""
        own_ids, own = sent.value
        cells = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(batch.num_rows, size)
        vec_ids = batch.column(0).to_numpy()
        scores = own.astype(np.float64) @ (low + width * cells.astype(np.float64)).T
        scores[own_ids[:, None] == vec_ids] = -np.inf
        return vec_ids, scores

    def bounds(batches):
        reached = np.full(len(ids), -np.inf)
        for batch in batches:
            for part in _parts(batch):
                _, scores = bases(part)
                if part.num_rows >= k:
                    kth = np.partition(scores, part.num_rows - k, axis=1)[:, part.num_rows - k]
                    reached = np.maximum(reached, kth + spread[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(ids))), pa.array(reached)], names=["query", "reached"])

    found = file.select("vec_id", "cells").mapInArrow(bounds, "query long, reached double").groupBy("query").agg(F.max("reached").alias("reached"))
    least = np.full(len(ids), -np.inf)
    for query, reached in found.collect():
        least[query] = reached
    least_sent = context.broadcast(least)

    def refine(batches):
        own_ids, own = sent.value
        reached = least_sent.value.copy()
        for batch in batches:
            for part in _parts(batch):
                vec_ids, scores = bases(part)
                exact = _matrix(part.column(2), size)
                rows = []
                for query in range(len(own_ids)):
                    upper = scores[query] + spread[0][query]
                    near = np.flatnonzero((upper >= reached[query]) & (upper > -np.inf))
                    near = near[np.argsort(-upper[near], kind="stable")]
                    best = np.zeros((0, 2), np.int64)
                    for first in range(0, len(near), 4 * k):
                        if upper[near[first]] < reached[query]:
                            break
                        some = near[first : first + 4 * k]
                        more = np.stack([exact[some] @ own[query], vec_ids[some]], axis=1)
                        best = np.concatenate([best, more])
                        best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
                        if len(best) == k:
                            reached[query] = max(reached[query], best[-1, 0])
                    rows.append(np.column_stack([np.full(len(best), own_ids[query]), best]))
                query_id, score, vec_id = np.concatenate(rows).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query_id, vec_id, score)], names=["query_id", "vec_id", "score"])

    return file.select("vec_id", "cells", "vector").mapInArrow(refine, "query_id long, vec_id long, score long")


def _parts(batch: pa.RecordBatch, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products, none left out.

    Both tables have vec_id and vector, an array of whole numbers; shorter
    vectors count as ending in zeros. A query's own vec_id is no candidate.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id. Rows with a null vec_id take no part. Queries are searched in blocks
    of bounded size. Scores are exact; where one might not fit 64 bits, ValueError
    is raised.
    """
    require(vectors, "vec_id", "vector")
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    file, grid = approximation_file(vectors)
    found = file.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")

    def search(rows: list) -> DataFrame:
        matrix = _matrix(pa.array([r[1] for r in rows], pa.list_(pa.int64())), grid.size)
        return found.unionByName(stored(_search_block(file, grid, np.array([r[0] for r in rows]), matrix, k), "found"))

    rows = []
    for row in queries.where("vec_id is not null").select("vec_id", "vector").toLocalIterator():
        rows.append(row)
        if len(rows) == QUERY_BLOCK:
            found, rows = search(rows), []
    if rows:
        found = search(rows)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

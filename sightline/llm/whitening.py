"""Whitening embeddings: uncorrelated components of variance one, by falling variance.

Workers add up sums, then products of centred vectors; only these totals, whose
number depends on the vectors' length and not on their number, reach the driver.
It finds the leading components and sends them back as a small projection.
Vectors hold whole numbers, so their sums are exact whatever their mean.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.eigen import leading_eigenpairs
from sightline.llm.tables import require

#: Components with less than this share of the total variance hold rounding errors only.
LEAST_SHARE = 1e-12
_DIGITS = Decimal(10) ** 38


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: ``components`` are unit rows, ``variances`` falls."""

    rows: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return [float(v / self.total_variance) for v in self.variances]


def _whole_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _distances(whole: np.ndarray, rows: int, sums: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Exact distance of each entry from the mean, as a whole part and the mean's remainder over ``rows``."""
    means = np.array([s // rows for s in sums], np.int64)
    return whole - means, np.array([s % rows for s in sums], np.int64)


def _centred(whole: np.ndarray, rows: int, sums: tuple[int, ...]) -> np.ndarray:
    part, rest = _distances(whole, rows, sums)
    return part - rest / rows


def exact_sums(vectors: DataFrame, width: int) -> tuple[int, ...]:
    """The sum of each dimension, exact at any number of rows."""

    def add(batches):
        totals = [0] * width
        for batch in batches:
            whole = _whole_matrix(batch.column(0), width)
            high, low = (whole >> 31).sum(axis=0), (whole & 0x7FFFFFFF).sum(axis=0)
            totals = [t + (int(h) << 31) + int(l) for t, h, l in zip(totals, high, low)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width, dtype=np.int32)), pa.array([Decimal(t) for t in totals], pa.decimal128(38, 0))],
            names=["dimension", "total"],
        )

    parts = vectors.select("vector").mapInArrow(add, "dimension int, total decimal(38,0)")
    return tuple(int(total) for _, total in sorted(parts.groupBy("dimension").agg(F.sum("total")).collect()))


def _mean_products(vectors: DataFrame, rows: int, width: int, values: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Mean over all rows of the products of each pair of the ``width`` values made from a vector."""
    first, second = np.triu_indices(width)

    def multiply(batches):
        total = np.zeros((width, width))
        for batch in batches:
            part = values(batch.column(0))
            total += part.T @ part
        columns = [pa.array(first.astype(np.int32)), pa.array(second.astype(np.int32)), pa.array(total[first, second])]
        yield pa.RecordBatch.from_arrays(columns, names=["i", "j", "total"])

    parts = vectors.select("vector").mapInArrow(multiply, "i int, j int, total double")
    matrix = np.zeros((width, width))
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("total")).collect():
        matrix[i, j] = matrix[j, i] = total / rows
    return matrix


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    require(vectors, "vec_id", "vector")
    return vectors.where("vector is not null").select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Find the leading components of ``vector``, an array of whole numbers.

    Null vectors take no part; shorter ones count as ending in zeros. Components
    without variance are left out, so there are fewer than ``components`` where
    the vectors span fewer dimensions, and none where all are equal.
    """
    vectors = _whole_vectors(vectors)
    rows, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if not rows or not width:
        return Whitening(rows, (0,) * width, np.zeros(0), np.zeros((0, width)), 0.0)
    sums = exact_sums(vectors, width)
    covariance = _mean_products(vectors, rows, width, lambda column: _centred(_whole_matrix(column, width), rows, sums))
    variances, found = leading_eigenpairs(covariance, components)
    total = float(np.trace(covariance))
    kept = variances > LEAST_SHARE * total
    return Whitening(rows, sums, variances[kept], found[kept], total)


def _projection(model: Whitening) -> np.ndarray:
    return (model.components / np.sqrt(model.variances)[:, None]).T


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, whitened, deviation) for every row with a vector; other columns are ignored.

    ``whitened`` has one number per component. ``deviation`` is the exact sum of
    (rows * x - sum of x)^2 over the dimensions, null beyond 38 digits.
    """
    context, width = vectors.sparkSession.sparkContext, len(model.sums)
    sent = context.broadcast((model.rows, model.sums, _projection(model)))

    def project(batches):
        rows, sums, projection = sent.value
        for batch in batches:
            whole = _whole_matrix(batch.column(1), width)
            part, rest = _distances(whole, rows, sums)
            result = (part - rest / rows) @ projection
            if float(np.abs(part).max(initial=0)) * max(rows, float(np.abs(part).max(initial=0))) * width >= 1 << 62:
                part = part.astype(object)
            squares, crossed = (part * part).sum(axis=1).tolist(), (part * rest).sum(axis=1).tolist()
            fixed = sum(int(r) ** 2 for r in rest)
            exact = [Decimal(rows * rows * s - 2 * rows * c + fixed) for s, c in zip(squares, crossed)]
            offsets = pa.array(np.arange(len(whole) + 1, dtype=np.int32) * result.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.ListArray.from_arrays(offsets, pa.array(result.ravel())),
                    pa.array([d if d < _DIGITS else None for d in exact], pa.decimal128(38, 0)),
                ],
                names=["vec_id", "whitened", "deviation"],
            )

    return _whole_vectors(vectors).mapInArrow(project, "vec_id long, whitened array<double>, deviation decimal(38,0)")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute difference between the whitened vectors' covariance and the identity matrix."""
    size, width = len(model.variances), len(model.sums)
    if not size:
        return 0.0
    sent = vectors.sparkSession.sparkContext.broadcast((model.rows, model.sums, _projection(model)))

    def project(column: pa.Array) -> np.ndarray:
        rows, sums, projection = sent.value
        return _centred(_whole_matrix(column, width), rows, sums) @ projection

    products = _mean_products(_whole_vectors(vectors), model.rows, size, project)
    return float(np.abs(products - np.eye(size)).max())

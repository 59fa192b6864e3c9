"""Whitening against numpy's own eigenvectors, and its results on degenerate tables."""

from __future__ import annotations

import numpy as np
import pytest

from sightline.llm.eigen import leading_eigenpairs
from sightline.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, vector array<long>, deviation string, n int"


def vectors(spark, rows):
    return spark.createDataFrame([(n, None if r is None else [int(x) for x in r], "x", 1) for n, r in enumerate(rows)], SCHEMA)


def symmetric(kind: str, size: int) -> np.ndarray:
    random = np.random.default_rng(size)
    if kind == "random":
        a = random.standard_normal((size, size))
        return a @ a.T
    if kind == "clustered":
        q, _ = np.linalg.qr(random.standard_normal((size, size)))
        a = q @ np.diag(np.repeat([5.0, 1.0], [size // 2, size - size // 2])) @ q.T
        return (a + a.T) / 2
    if kind == "rank one":
        v = random.standard_normal(size)
        return 1e9 * np.outer(v, v)
    return np.zeros((size, size))


@pytest.mark.parametrize("size", [1, 2, 3, 40])
@pytest.mark.parametrize("kind", ["random", "clustered", "rank one", "zero"])
def test_eigenpairs_solve_the_matrix(kind, size):
    matrix = symmetric(kind, size)
    values, found = leading_eigenpairs(matrix, 10)
    scale = max(np.abs(matrix).max(), 1e-300)
    expected = np.linalg.eigvalsh(matrix)[::-1][:10]
    assert np.abs(values - expected).max() <= 1e-13 * size * scale
    assert np.abs(found @ found.T - np.eye(len(values))).max() <= 1e-12
    assert np.abs(matrix @ found.T - found.T * values).max() <= 1e-12 * size * scale


def test_whitened_vectors_are_uncorrelated_far_from_the_origin(spark):
    random = np.random.default_rng(3)
    rows = (random.standard_normal((400, 6)) @ random.standard_normal((6, 6)) * 40).astype(int) + 10**12
    table = vectors(spark, [*rows, None])
    model = fit_whitening(table, components=4)
    found = sorted(whiten(table, model).collect())
    assert [r.vec_id for r in found] == list(range(400))
    white = np.array([r.whitened for r in found])
    assert white.shape == (400, 4) and np.abs(white.T @ white / 400 - np.eye(4)).max() < 1e-9
    assert identity_error(table, model) < 1e-9
    sums = rows.sum(axis=0).tolist()
    assert [int(r.deviation) for r in found] == [sum((400 * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in rows]
    centred = rows - rows.mean(axis=0)
    shares = np.linalg.eigvalsh(centred.T @ centred)[::-1] / (centred**2).sum()
    assert model.explained == pytest.approx(list(shares[:4]))


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [None], [[3, 4]], [[3, 4]] * 5, [[]]):
        table = vectors(spark, rows)
        model = fit_whitening(table)
        kept = [r for r in rows if r is not None]
        assert model.explained == [] and identity_error(table, model) == 0
        assert [(r.whitened, int(r.deviation)) for r in whiten(table, model).collect()] == [([], 0)] * len(kept)


def test_shorter_vectors_end_in_zeros_and_large_distances_stay_exact(spark):
    rows = [[5], [5, 0], [-(2**50), 7], [2**50, 1]]
    table = vectors(spark, rows)
    found = sorted(whiten(table, fit_whitening(table)).collect())
    assert found[0].whitened == found[1].whitened
    full = [[*r, 0][:2] for r in rows]
    sums = [sum(column) for column in zip(*full)]
    assert [int(r.deviation) for r in found] == [sum((4 * x - s) ** 2 for x, s in zip(row, sums)) for row in full]

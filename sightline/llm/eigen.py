"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits on one machine.

Householder reflections make the matrix tridiagonal. Sturm counts, the number of
eigenvalues below a value, then narrow each wanted eigenvalue down by bisection,
and inverse iteration gives its vector. Vectors of eigenvalues that lie close
together are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the matrix's norm form a cluster.
CLUSTER = 1e-3
MOST_ITERATIONS = 8


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and rotation q of a tridiagonal t with matrix = q t q'."""
    a, n = matrix.astype(float), len(matrix)
    rotation = np.eye(n)
    for k in range(n - 2):
        column = a[k + 1 :, k].copy()
        length = np.copysign(np.linalg.norm(column), column[0])
        if not column[1:].any():
            continue
        mirror = column
        mirror[0] += length
        mirror /= np.linalg.norm(mirror)
        block = a[k + 1 :, k + 1 :]
        image = block @ mirror
        image -= (mirror @ image) * mirror
        block -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        a[k + 1, k] = -length
        rotation[:, k + 1 :] -= 2 * np.outer(rotation[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), rotation


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value, how many eigenvalues of the tridiagonal matrix are smaller."""
    tiny = _EPS**2 * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    pivot, below = np.ones(len(values)), np.zeros(len(values), int)
    for d, squared in zip(diagonal, np.concatenate([[0.0], off**2])):
        pivot = d - values - squared / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, largest first."""
    n = len(diagonal)
    reach = np.concatenate([[0.0], np.abs(off)]) + np.concatenate([np.abs(off), [0.0]])
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    place = n - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        smaller = count_below(diagonal, off, middle) >= place
        high, low = np.where(smaller, middle, high), np.where(smaller, low, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; pivots are at least ``least``."""
    n = len(diagonal)
    rows, x = [], right.tolist()
    first, second = float(diagonal[0]), float(off[0]) if n > 1 else 0.0
    third = 0.0
    for k in range(n - 1):
        below = [float(off[k]), float(diagonal[k + 1]), float(off[k + 1]) if k + 2 < n else 0.0]
        above = [first, second, third]
        if abs(below[0]) > abs(above[0]):
            above, below = below, above
            x[k], x[k + 1] = x[k + 1], x[k]
        if abs(above[0]) < least:
            above[0] = least
        factor = below[0] / above[0]
        x[k + 1] -= factor * x[k]
        first, second, third = below[1] - factor * above[1], below[2] - factor * above[2], 0.0
        rows.append(above)
    rows.append([first if abs(first) >= least else least, 0.0, 0.0])
    x += [0.0, 0.0]
    for k in range(n - 1, -1, -1):
        x[k] = (x[k] - rows[k][1] * x[k + 1] - rows[k][2] * x[k + 2]) / rows[k][0]
    return np.array(x[:n])


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, largest first, and their unit vectors as rows."""
    count = min(count, len(matrix))
    if not matrix.any():
        return np.zeros(count), np.eye(len(matrix))[:count]
    diagonal, off, rotation = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, count)
    norm = max(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0), np.finfo(float).tiny)
    random = np.random.default_rng(1)
    vectors, cluster = np.zeros((count, len(matrix))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * norm:
            cluster = k
        near = vectors[cluster:k]
        vector = random.standard_normal(len(matrix))
        for _ in range(MOST_ITERATIONS):
            for _ in range(2):
                vector -= near.T @ (near @ vector)
            vector /= np.linalg.norm(vector)
            before, vector = vector, _solve(diagonal - value, off, vector, _EPS * norm)
            for _ in range(2):
                vector -= near.T @ (near @ vector)
            vector /= np.linalg.norm(vector)
            if 1 - abs(before @ vector) < _EPS:
                break
        vectors[k] = vector
    return values, vectors @ rotation.T

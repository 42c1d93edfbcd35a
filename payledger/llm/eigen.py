"""Leading eigenvalues and eigenvectors of one symmetric matrix, small enough for the driver.

The matrix is brought to tridiagonal form by reflections.  Counting sign changes in its elimination tells how
many eigenvalues lie below a number, so each one is found by bisection; inverse iteration then gives its vector.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this part of the largest one are one cluster, whose vectors are kept orthogonal.
CLUSTER_GAP = 1e-3
INVERSE_STEPS = 5


def tridiagonal_form(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, next diagonal, and the orthogonal matrix that turns the tridiagonal form back into ``matrix``."""
    a, basis = matrix.astype(np.float64), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size == 0:
            continue
        mirror /= size
        a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def _count_below(diagonal: np.ndarray, beside: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are less than each limit."""
    least = np.finfo(np.float64).tiny
    count, pivot = np.zeros(len(limits), np.int64), np.ones(len(limits))
    for value, squared in zip(diagonal, np.concatenate([[0.0], beside ** 2]), strict=True):
        pivot = value - limits - squared / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def _bisect(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling."""
    reach = np.concatenate([[0.0], np.abs(beside)]) + np.concatenate([np.abs(beside), [0.0]])
    rank = len(diagonal) - 1 - np.arange(count)
    low, high = np.full(count, (diagonal - reach).min() - 1e-12), np.full(count, (diagonal + reach).max() + 1e-12)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = _count_below(diagonal, beside, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) x = right`` for each shift and its column, exchanging rows where the pivot is smaller."""
    size, count = right.shape
    beside = np.concatenate([beside, [0.0]])
    upper = np.zeros((3, size, count))
    right = right.copy()
    row = np.stack([diagonal[0] - shifts, np.full(count, beside[0]), np.zeros(count)])
    for k in range(size - 1):
        below = np.stack([np.full(count, beside[k]), diagonal[k + 1] - shifts, np.full(count, beside[k + 1])])
        swap = np.abs(below[0]) > np.abs(row[0])
        row, below = np.where(swap, below, row), np.where(swap, row, below)
        right[k], right[k + 1] = np.where(swap, right[k + 1], right[k]), np.where(swap, right[k], right[k + 1])
        row[0] = np.where(row[0] == 0, np.finfo(np.float64).eps, row[0])
        factor = below[0] / row[0]
        upper[:, k], right[k + 1] = row, right[k + 1] - factor * right[k]
        row = np.stack([below[1] - factor * row[1], below[2] - factor * row[2], np.zeros(count)])
    upper[:, -1] = row
    upper[0, -1] = np.where(np.abs(row[0]) < np.finfo(np.float64).eps, np.finfo(np.float64).eps, row[0])
    found = np.zeros((size + 2, count))
    for k in range(size - 1, -1, -1):
        found[k] = (right[k] - upper[1, k] * found[k + 1] - upper[2, k] * found[k + 2]) / upper[0, k]
    return found[:size]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    The same matrix gives the same vectors each time.  A matrix smaller than ``count`` gives all it has.
    """
    count = min(count, len(matrix))
    scale = float(np.abs(matrix).max(initial=0.0))
    if not count or scale == 0:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, beside, basis = tridiagonal_form(matrix / scale)
    values = _bisect(diagonal, beside, count)
    begins = np.concatenate([[0], np.flatnonzero(-np.diff(values) > CLUSTER_GAP * np.abs(values).max()) + 1, [count]])
    # Equal eigenvalues get slightly different shifts, or their systems would be the same.
    shifts = values - np.arange(count) * 4 * np.finfo(np.float64).eps
    vectors = np.random.default_rng(1).standard_normal((len(matrix), count))
    for _ in range(INVERSE_STEPS):
        vectors = _solve(diagonal, beside, shifts, vectors / np.linalg.norm(vectors, axis=0))
        vectors /= np.linalg.norm(vectors, axis=0)
        for begin, end in zip(begins, begins[1:], strict=False):
            if end - begin > 1:
                vectors[:, begin:end] = np.linalg.qr(vectors[:, begin:end])[0]
    return values * scale, basis @ vectors

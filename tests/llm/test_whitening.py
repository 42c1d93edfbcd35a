"""Whitening against numpy's own eigenvectors, on small tables made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from payledger.llm import queries, whitening
from payledger.llm.eigen import leading_eigenpairs

SCHEMA = "vec_id long, embedding array<float>, whitened string, vector int"


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


@pytest.mark.parametrize("values", [
    [5.0], [3.0, 1.0], np.arange(40.0), [1.0] * 12, [7.0] * 5 + [1e-9] * 5, [2.0, 2.0 + 1e-13, 2.0 - 1e-13, 1.0, 0.0, 0.0],
    10.0 ** -np.arange(20), [1e12, 1e12 - 1, 3.0, 2.0]], ids=str)
@pytest.mark.parametrize("rotated", [True, False])
def test_eigenpairs(values, rotated):
    turn = rotation(len(values)) if rotated else np.eye(len(values))
    matrix = turn @ np.diag(values) @ turn.T
    count = min(32, len(values))
    found, vectors = leading_eigenpairs(matrix, 32)
    size = np.abs(matrix).max()
    assert np.allclose(found, np.sort(values)[::-1][:count], rtol=0, atol=1e-13 * size * len(values))
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-11
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * size * len(values)


def test_eigenpairs_of_zeros():
    values, vectors = leading_eigenpairs(np.zeros((3, 3)), 2)
    assert values.tolist() == [0, 0] and vectors.shape == (3, 2)


def made_up_vectors(n: int = 300, size: int = 6) -> list[tuple]:
    """Correlated vectors, some repeated, and odd ones: null, empty, not finite, huge, and of another length."""
    random = np.random.default_rng(3)
    mixed = random.standard_normal((n, size)) @ random.standard_normal((size, size)) + 5
    rows = [(k, [float(x) for x in row], "x", 1) for k, row in enumerate(mixed.astype(np.float32))]
    rows += [rows[0], rows[0], (None, rows[1][1], None, None), (900, [0.0] * size, "x", 1)]
    bad = [None, [], [1.0] * (size - 1) + [None], [math.nan] * size, [math.inf] * size, [1e20] * size, [1.0, 2.0]]
    return rows + [(1000 + k, vector, "x", 1) for k, vector in enumerate(bad)]


def test_components_are_those_of_the_exact_covariance(spark, tmp_path):
    rows = made_up_vectors()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    good = [r for r in rows if r[0] is None or r[0] < 1000]
    grid = np.array([[math.floor(64 * x) + 1_000_000 for x in r[1]] for r in good])
    n, sums = len(grid), grid.sum(axis=0)
    centred = grid - grid.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = centred @ vectors / np.sqrt(values)
    found = queries.whitened_embeddings(spark, str(tmp_path))
    assert dict(found.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint",
                                  "whitened": "double", "explained": "double", "identity_error": "double"}
    found = found.collect()
    assert len(found) == 6 * n and {r.n for r in found} == {n} and {r.identity_error < 1e-9 for r in found} == {True}
    signs = {}
    for k, row in enumerate(good):
        for r in (r for r in found if r.vec_id == row[0]):
            c = r.component - 1
            sign = signs.setdefault(c, np.sign(r.whitened * expected[k, c]))
            assert r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(grid[k], sums, strict=True))
            assert math.isclose(r.whitened, sign * expected[k, c], rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(r.explained, values[c] / values.sum(), rel_tol=1e-9)


def test_unused_vectors_and_other_columns_stay(spark):
    table = spark.createDataFrame(made_up_vectors(), SCHEMA)
    found = whitening.whiten(table, whitening.fit_whitening(table, components=2)).collect()
    assert len(found) == len(made_up_vectors())
    assert all((r.whitened is None) == (r.vec_id is not None and r.vec_id >= 1000) for r in found)
    assert {len(r.whitened.components) for r in found if r.whitened} == {2} and found[0].vector == 1


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, [1.0, 2.0], None, None)] * 3], ids=["empty", "null", "equal"])
def test_tables_without_variance_have_no_components(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_deviations_beyond_64_bits_stay_exact(spark):
    table = spark.createDataFrame([(k, [2.0 ** 30 * (k % 2)] * 2, None, None) for k in range(200)], SCHEMA)
    found = whitening.whiten(table, whitening.fit_whitening(table)).collect()
    assert {int(r.whitened.deviation) for r in found} == {2 * (100 * 64 * 2 ** 30) ** 2}

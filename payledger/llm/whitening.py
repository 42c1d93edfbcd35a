"""Whitening of vectors: uncorrelated components of variance one, most important first.

Every vector counts: one pass gives exact sums, the next the centred covariance, both added up in their tasks
first.  What reaches the driver is one matrix as wide as a vector.  Its leading components are broadcast, and each
vector is projected where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.llm.eigen import leading_eigenpairs

COMPONENTS = 32
#: Entries become whole multiples of 1 / GRID, moved up by OFFSET, so that sums are exact in any order.
GRID = 64
OFFSET = 1_000_000
#: Entries of this size or more are treated as not finite.
LARGEST_ENTRY = 2.0 ** 31
#: A component with less than this part of the whole variance is rounding noise and is left out.
LEAST_SHARE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with entry sums ``sums`` were fitted; ``directions`` holds one unit vector in each column."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Each component's part of the whole variance."""
        return (self.variances / self.total_variance).tolist() if len(self.variances) else []


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite and under ``LARGEST_ENTRY``."""
    bad = F.exists(vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) >= LARGEST_ENTRY), F.lit(True)))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _on_grid(vectors: pa.Array, size: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(entries * GRID).astype(np.int64).reshape(-1, size) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and entry sums of a task's vectors, for each length."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        sizes = batch.column(0).value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            grid = _on_grid(batch.column(0).filter(pa.array(sizes == size)), size)
            n, total = found.get(size, (0, 0))
            found[size] = n + len(grid), total + grid.sum(axis=0)
    for size, (n, total) in found.items():
        places = np.arange(size)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(size, size)), pa.array(places), pa.array(np.full(size, n)),
                                          pa.array(total)], names=["size", "place", "n", "total"])


def _centred(grid: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Entries less their mean.  Whole numbers are subtracted first, so no digits are lost."""
    whole, rest = zip(*(divmod(s, n) for s in sums), strict=True)
    return (grid - np.array(whole, np.int64)) - np.array(rest, np.float64) / n


def _covariance(vectors: DataFrame, n: int, sums: list[int], directions: np.ndarray | None = None) -> np.ndarray:
    """Covariance of all vectors, or of their projections on ``directions``, with divisor ``n``."""
    shared = vectors.sparkSession.sparkContext.broadcast(directions)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = _centred(_on_grid(batch.column(0), len(sums)), n, sums)
            if shared.value is not None:
                rows = rows @ shared.value
            total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            row, column = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])],
                                             names=["row", "column", "product"])

    cells = (vectors.mapInArrow(products, "row long, column long, product double")
             .groupBy("row", "column").agg(F.sum("product").alias("product")).toPandas())
    width = len(sums) if directions is None else directions.shape[1]
    matrix = np.zeros((width, width))
    matrix[cells["row"], cells["column"]] = matrix[cells["column"], cells["row"]] = cells["product"] / n
    return matrix


def _usable_vectors(table: DataFrame, vector: str, size: int | None = None) -> DataFrame:
    fits = usable(F.col(vector)) if size is None else usable(F.col(vector)) & (F.size(vector) == size)
    return table.where(fits).select(F.col(vector).cast("array<double>").alias("vector"))


def fit_whitening(table: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Find the leading components of all usable vectors.

    Vectors have one length; if not, the most frequent one counts (on a tie the smaller), and the others are
    left out.  Components without variance are left out too, so fewer than ``components`` can come back: none
    for an empty table or for equal vectors.
    """
    found = (_usable_vectors(table, vector).mapInArrow(_sums, "size long, place long, n long, total long")
             .groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
             .orderBy(F.desc("n"), "size", "place").collect())
    if not found:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    size, n = found[0].size, found[0].n
    sums = [int(r.total) for r in found if r.size == size]
    matrix = _covariance(_usable_vectors(table, vector, size), n, sums)
    variances, directions = leading_eigenpairs(matrix, components)
    total = float(np.trace(matrix))
    real = variances > LEAST_SHARE * total
    return Whitening(n, sums, directions[:, real], variances[real], total)


def whiten(table: DataFrame, fitted: Whitening, vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """Add a struct column: ``components`` (array of double, most important first) and ``deviation``.

    ``deviation`` is exact: the sum over entries of ``(n * x - sum of all x) ** 2``, with ``x`` the entry on its grid.
    The struct is null for vectors that can't be used or have another length than the fitted ones.  All other
    columns stay; one named like ``into`` is replaced.
    """
    n, sums = fitted.n, fitted.sums
    scaled = table.sparkSession.sparkContext.broadcast(fitted.directions / np.sqrt(fitted.variances))

    @F.arrow_udf("components array<double>, deviation decimal(38,0)")
    def project(vectors: pa.Array) -> pa.Array:
        held = vectors.is_valid().to_numpy(zero_copy_only=False)
        grid = _on_grid(vectors.drop_null(), max(len(sums), 1))
        rows = (_centred(grid, n, sums) if len(grid) else np.zeros((0, len(scaled.value)))) @ scaled.value
        whole = np.array([s // n for s in sums], np.int64)
        rest = np.array([s % n for s in sums], np.int64)
        apart = grid - whole if len(grid) else grid
        if np.abs(apart).max(initial=0) * float(n) >= 2.0 ** 31 / max(len(sums), 1) ** 0.5:
            apart, rest = apart.astype(object), rest.astype(object)
        squares = ((apart * n - rest) ** 2).sum(axis=1) if len(grid) else np.zeros(0, np.int64)
        offsets = np.concatenate([[0], np.cumsum(held * scaled.value.shape[1])]).astype(np.int32)
        deviations = np.full(len(vectors), None, object)
        deviations[held] = [int(s) for s in squares]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel())), pa.array(deviations, pa.decimal128(38, 0))],
            names=["components", "deviation"], mask=pa.array(~held))

    fits = usable(F.col(vector)) & (F.size(vector) == len(sums))
    return table.withColumn(into, project.asNondeterministic()(F.when(fits, F.col(vector)).cast("array<double>")))


def identity_error(table: DataFrame, fitted: Whitening, vector: str = "embedding") -> float:
    """Largest entry, without sign, of the whitened vectors' covariance less the identity; 0 without components.

    It is measured over all vectors and shows how exact the fit is.
    """
    if not len(fitted.variances):
        return 0.0
    matrix = _covariance(_usable_vectors(table, vector, len(fitted.sums)), fitted.n, fitted.sums,
                         fitted.directions / np.sqrt(fitted.variances))
    return float(np.abs(matrix - np.eye(len(matrix))).max())

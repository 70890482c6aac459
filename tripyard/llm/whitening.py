"""Whitening of embeddings: uncorrelated components of variance 1.

1. One pass gives the number of vectors and their exact sums, a second the
   scatter matrix of the centred vectors. Both add up small matrices, one
   for each task, so only sums of the size of one matrix reach the driver.
2. Pivoted Cholesky factors the scatter, largest remaining variance first,
   and stops where nothing but rounding is left.
3. One-sided Jacobi turns pairs of the factor's columns until all are at
   right angles. Their squared lengths are then the eigenvalues and their
   directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.sources.tables import read_table

COMPONENTS = 8
# Vectors are counted in whole steps of 1 / SCALE, so that sums are exact.
SCALE = 1024
SHIFT = 100_000
# Vectors multiplied at a time.
BLOCK = 4096


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semidefinite matrix, with as
    many columns as the matrix has rank."""
    left, columns = matrix.astype(np.float64).copy(), []
    limit = np.finfo(np.float64).eps * len(matrix) * max(0.0, np.diagonal(matrix).max(initial=0.0))
    for _ in range(len(matrix)):
        pivot = int(np.argmax(np.diagonal(left)))
        if left[pivot, pivot] <= limit:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        columns.append(column)
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0.0
    return np.array(columns).reshape(-1, len(matrix)).T


def jacobi_columns(factor: np.ndarray) -> np.ndarray:
    """The columns of ``factor`` turned pair by pair until all are orthogonal.
    Half of the columns meet the other half at once, and all meet in turn."""
    turned = factor.copy() if factor.shape[1] % 2 == 0 else np.column_stack([factor, np.zeros(len(factor))])
    order = np.arange(turned.shape[1])
    for _ in range(60):
        largest = 0.0
        for _ in range(max(0, len(order) - 1)):
            a, b = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            x, y = turned[:, a], turned[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            size = np.sqrt(xx * yy)
            largest = max(largest, float(np.divide(np.abs(xy), size, out=np.zeros_like(xy), where=size > 0).max()))
            # The smaller of the two angles that do it, or turns never settle.
            angle = 0.5 * np.arctan2(np.where(xx < yy, -2, 2) * xy, np.abs(xx - yy))
            turned[:, a], turned[:, b] = np.cos(angle) * x + np.sin(angle) * y, np.cos(angle) * y - np.sin(angle) * x
            order[1:] = np.roll(order[1:], 1)
        if largest < 1e-15 * len(factor):
            break
    return turned


@dataclass
class Whitening:
    """Exact sums of ``n`` fitted vectors, their variances along the leading
    components (columns of ``directions``) and in total."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return (self.n * steps - self.sums) / self.n

    def project(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ self.directions / np.sqrt(self.variances)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    return vectors.where(F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _steps(vectors: pa.Array) -> np.ndarray:
    """A batch of vectors as whole steps, one row for each."""
    return np.floor(SCALE * vectors.flatten().to_numpy().astype(np.float64)).astype(np.int64).reshape(len(vectors), -1) + SHIFT


def _sum_over(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """Sum of ``part`` (a matrix) over blocks of vectors, added up row by row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                found = part(_steps(batch.column(0).slice(low, BLOCK)))
                total = found if total is None else total + found
        if total is not None:
            rows, places = np.indices(total.shape)
            yield pa.record_batch([pa.array(rows.ravel(), pa.int32()), pa.array(places.ravel(), pa.int32()), pa.array(total.ravel())], names=["row", "place", "value"])

    cells = vectors.select(column).mapInArrow(add, f"row int, place int, value {kind}").groupBy("row", "place").agg(F.sum("value").alias("value")).toPandas()
    if cells.empty:
        return None
    out = np.zeros((cells.row.max() + 1, cells.place.max() + 1), dtype=cells.value.dtype)
    out[cells.row, cells.place] = cells.value
    return out


def fit(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of all ``vectors``, which must be ``usable`` and of one
    length; None without rows. Directions without variance are left out."""
    counted = _sum_over(vectors, column, lambda x: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]), "long")
    if counted is None:
        return None
    found = Whitening(int(counted[1, 0]), counted[0], np.ones(1), np.ones((1, 1)), 0.0)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = found.centred(x)
        return centred.T @ centred

    covariance = _sum_over(vectors, column, scatter, "double") / found.n
    columns = jacobi_columns(pivoted_cholesky(covariance))
    variances = (columns**2).sum(axis=0)
    best = np.argsort(-variances, kind="stable")[:components]
    best = best[variances[best] > 0]
    return Whitening(found.n, found.sums, variances[best], columns[:, best] / np.sqrt(variances[best]), float(np.trace(covariance)))


def identity_error(vectors: DataFrame, column: str, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors, measured over all of
    them, is from the identity at its worst entry."""

    def products(x: np.ndarray) -> np.ndarray:
        white = fitted.project(x)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    total = _sum_over(vectors, column, products, "double") / fitted.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(total) - 1)).max(initial=0.0))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vectors`` (vec_id, ``column`` and any more columns) along their
    leading components: vec_id, component (from 1, by falling variance), n
    (vectors fitted), deviation (squared distance from the mean, times n * n,
    in steps; null where it passes 64 bits), whitened, explained (the
    component's share of the variance) and identity_error.

    Rows without a vector or with a null, infinite or undefined entry are left
    out, and so are vectors of another length than most have. Repeated rows
    count as often as they occur. Without variance there are no components and
    no rows, as for an empty table.
    """
    rows = usable(vectors, column)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = rows.groupBy(F.size(column).alias("length")).count().where("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size(column) == (lengths.length if lengths else 0))
    fitted = fit(rows, column, components) if lengths else None
    if fitted is None or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error, shares = identity_error(rows, column, fitted), fitted.variances / fitted.total
    numbers = np.arange(1, len(shares) + 1, dtype=np.int32)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                part = batch.slice(low, BLOCK)
                x = _steps(part.column(1))
                apart = fitted.n * x - fitted.sums
                wide = (apart.astype(np.float64) ** 2).sum(axis=1) >= 2.0**63
                each = np.repeat(np.arange(len(part)), len(shares))
                yield pa.record_batch(
                    [
                        part.column(0).take(pa.array(each)),
                        pa.array(np.tile(numbers, len(part))),
                        pa.array(np.full(len(each), fitted.n)),
                        pa.array((apart * apart).sum(axis=1)[each], mask=wide[each]),
                        pa.array(fitted.project(x).ravel()),
                        pa.array(np.tile(shares, len(part))),
                        pa.array(np.full(len(each), error)),
                    ],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.select("vec_id", column).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored embeddings along their eight leading components."""
    return whiten(read_table(spark, folder, "embeddings"))

"""Whitening of embeddings: leading principal components, each scaled to variance one.

The covariance is summed in Spark over all distinct vectors. Its decomposition works on a matrix as wide
as a vector, so it runs on the driver; the components are then sent to every task, which projects its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.store import stored

_WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal basis of a symmetric matrix, by Householder reflections."""
    reduced, basis = matrix.copy(), np.eye(len(matrix))
    for k in range(len(matrix) - 2):
        axis = reduced[k + 1 :, k].copy()
        axis[0] += np.copysign(np.linalg.norm(axis), axis[0])
        length = np.linalg.norm(axis)
        if length == 0:
            continue
        axis /= length
        reduced[k + 1 :] -= 2 * np.outer(axis, axis @ reduced[k + 1 :])
        reduced[:, k + 1 :] -= 2 * np.outer(reduced[:, k + 1 :] @ axis, axis)
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ axis, axis)
    return np.diag(reduced).copy(), np.diag(reduced, 1).copy(), basis


def _eigenvalues_below(diagonal: np.ndarray, squares: np.ndarray, limits: np.ndarray, least: float) -> np.ndarray:
    """How many eigenvalues lie below each limit: the negative terms of its Sturm sequence."""
    count, term = np.zeros(len(limits), np.int64), np.ones(len(limits))
    for entry, square in zip(diagonal, np.concatenate(([0.0], squares)), strict=True):
        term = entry - limits - square / term
        term = np.where(np.abs(term) < least, -least, term)
        count += term < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, size: int) -> np.ndarray:
    """The `size` largest eigenvalues of a tridiagonal matrix, falling, by bisection to the last bit."""
    reach = np.abs(np.concatenate(([0.0], beside))) + np.abs(np.concatenate((beside, [0.0])))
    least = np.finfo(float).tiny + np.finfo(float).eps ** 2 * (np.abs(diagonal) + reach).max()
    low = np.full(size, (diagonal - reach).min())
    high = np.full(size, (diagonal + reach).max())
    below = len(diagonal) - np.arange(1, size + 1)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = _eigenvalues_below(diagonal, beside**2, middle, least) <= below
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit vector per eigenvalue, by inverse iteration; those of close eigenvalues are kept at right angles."""
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = np.abs(matrix).sum(axis=1).max()
    draws, vectors = np.random.default_rng(7), np.empty((len(diagonal), len(values)))
    for k, value in enumerate(values):
        cluster = vectors[:, [j for j in range(k) if values[j] - value <= 1e-3 * scale]]
        vector = draws.standard_normal(len(diagonal))
        shifted = matrix - (value + (k + 1) * np.finfo(float).eps * scale) * np.eye(len(diagonal))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, k] = vector
    return vectors


def principal_components(covariance: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as columns; those that are zero up to rounding are left out."""
    diagonal, beside, basis = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, min(size, len(diagonal)))
    values = values[values > 1e-12 * np.trace(covariance)]
    vectors = basis @ _eigenvectors(diagonal, beside, values)
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])


@dataclass(frozen=True)
class Centre:
    """Number and exact sums of the fitted vectors."""

    n: int
    sums: np.ndarray

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        """n * x - S, exact while it fits 64 bits."""
        base = self.sums // self.n
        return self.n * (vectors - base) - (self.sums - self.n * base)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """x - S / n, rounded once the whole parts are subtracted."""
        base = self.sums // self.n
        return (vectors - base) - (self.sums - self.n * base) / self.n


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(centre: Centre, weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((weights.shape[1], weights.shape[1]))
        for batch in batches:
            projected = centre.centred(_matrix(batch.column(0), len(weights))) @ weights
            total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    return run


def _covariance(fitted: DataFrame, centre: Centre, weights: np.ndarray) -> np.ndarray:
    """Covariance of the fitted vectors' projections; every task sends one matrix, added up entry by entry."""
    products = fitted.select("vector").mapInArrow(_products(centre, weights), "at long, value double")
    sums = products.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"]
    width = weights.shape[1]
    return sums.to_numpy(dtype=float).reshape(width, width) / centre.n


def _project(centre: Centre, weights: np.ndarray, explained: np.ndarray, error: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(explained)
        for batch in batches:
            vectors = _matrix(batch.column(1), len(weights))
            scaled = centre.scaled(vectors)
            too_long = (scaled.astype(float) ** 2).sum(axis=1) > 2.0**63 - 2.0**40
            rows = len(vectors)
            columns = [
                np.repeat(batch.column(0).to_numpy(), size),
                np.tile(np.arange(1, size + 1, dtype=np.int32), rows),
                np.full(rows * size, centre.n),
                pa.array(np.repeat((scaled**2).sum(axis=1), size), mask=np.repeat(too_long, size)),
                (centre.centred(vectors) @ weights).ravel(),
                np.tile(explained, rows),
                np.full(rows * size, error),
            ]
            names = [field.split()[0] for field in _WHITENED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    return run


def whole_numbers(embeddings: DataFrame, scale: int, offset: int) -> DataFrame:
    """(vec_id, vector) with each entry c of `embedding` as floor(scale * c) + offset.

    Rows whose vector is null, empty, or holds null or non-finite entries are left out.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rounded = F.transform(value, lambda c: F.floor(c.cast("double") * scale) + offset)
    return embeddings.where(F.coalesce(finite, F.lit(False)) & (F.size(value) > 0)).select("vec_id", rounded.alias("vector"))


def whitened(vectors: DataFrame, size: int = 16) -> DataFrame:
    """Project vectors of whole numbers (vec_id, vector array<long>) on their leading principal components.

    The components are fitted on each distinct vector once, however often it is repeated. Returns one row per
    input row and component (numbered from 1 by falling variance): n, the distinct vectors; deviation, the
    exact sum over dimensions of (n * x - S)^2 with S their sums, null if over 63 bits; whitened, the projection
    over its standard deviation; explained, the component's share of all variance; identity_error, the largest
    entry by which the covariance of the fitted projections differs from the identity. There are fewer
    components where the vectors vary in fewer directions, and no rows if all are equal or the table is empty.
    Vectors of another length than the most frequent one (the longer of equally frequent ones) take no part.
    """
    spark = vectors.sparkSession
    fitted = stored(vectors.select("vector").distinct(), "distinct-vectors")
    lengths = fitted.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return spark.createDataFrame([], _WHITENED)
    width, n = lengths
    of_width = F.size("vector") == width
    fitted = fitted.where(of_width)
    sums = fitted.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x")).collect()
    centre = Centre(n, np.array([total for _, total in sorted(sums)], dtype=np.int64))

    covariance = _covariance(fitted, centre, np.eye(width))
    if n < 2 or np.trace(covariance) == 0:
        return spark.createDataFrame([], _WHITENED)
    values, components = principal_components(covariance, size)
    weights = components / np.sqrt(values)
    error = float(np.abs(_covariance(fitted, centre, weights) - np.eye(len(values))).max())
    project = _project(centre, weights, values / np.trace(covariance), error)
    return vectors.where(of_width).select("vec_id", "vector").mapInArrow(project, _WHITENED)

"""Whitening of embeddings: leading principal components, scaled to unit variance.

The leading eigenvalues of the covariance are found by spectrum slicing.  The LDLᵀ factors of the
covariance shifted by s have as many negative pivots as there are eigenvalues below s, so such counts
isolate each eigenvalue between two bounds.  Rayleigh quotient iteration then converges cubically, and
two more counts around its result certify which eigenvalue it is.

Spark sums over the rows; only totals whose size depends on the vectors' length reach the driver.
Vectors hold whole numbers (see ``fixed_point``), which makes sums exact and independent of row order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Components returned, at most.
COMPONENTS = 8

#: Steps per unit and offset of whole-number vectors.
STEPS = 1024
OFFSET = 100_000

#: Relative to the covariance's size: the distance at which eigenvalues count as equal, and the
#: smallest variance that can be scaled to 1.
PRECISION = 1e-13


def is_usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers; false for NULL."""
    finite = F.forall(vector, lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fixed_point(vector: Column) -> Column:
    """Entries in steps of 1/1024, rounded down, plus an offset; as ``array<bigint>``."""
    return F.transform(vector.cast("array<double>"), lambda entry: F.floor(entry * STEPS) + OFFSET)


def _rows(vectors: pa.Array) -> np.ndarray:
    """A batch of vectors as a matrix; vectors of different lengths raise an error."""
    lengths = np.diff(vectors.offsets.to_numpy())
    if len(lengths) == 0:
        return np.empty((0, 0), np.int64)
    if (lengths != lengths[0]).any():
        raise ValueError("vectors differ in length")
    return vectors.flatten().to_numpy().reshape(len(lengths), -1)


def _totals(vectors: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``of_batch`` returns for each batch, added up by position."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(_rows(batch.column(0))).ravel()
                if total is not None and len(total) != len(part):
                    raise ValueError("vectors differ in length")
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "total"])

    summed = vectors.mapInArrow(partial, f"at bigint, total {kind}").groupBy("at").agg(F.sum("total").alias("total"), F.count("*").alias("parts"))
    rows = sorted(summed.collect())
    if len({row.parts for row in rows}) > 1:
        raise ValueError("vectors differ in length")
    return np.array([row.total for row in rows])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a symmetric matrix after Householder reflections.

    These change neither the eigenvalues nor the inertia of any shifted matrix, and make a count cheap.
    """
    rest, size = matrix.astype(float), len(matrix)
    for k in range(size - 2):
        column = rest[k + 1 :, k]
        length = -np.copysign(np.linalg.norm(column), column[0])
        axis = column.copy()
        axis[0] -= length
        if not (norm := np.linalg.norm(axis)):
            continue
        axis /= norm
        block = rest[k + 1 :, k + 1 :]
        image = block @ axis
        image -= (axis @ image) * axis
        block -= 2 * (np.outer(axis, image) + np.outer(image, axis))
        rest[k + 1, k] = length
    return np.diagonal(rest).copy(), np.diagonal(rest, -1).copy()


class Spectrum:
    """Eigenvalues of a symmetric matrix, numbered from 1 by falling size."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.diagonal, off = tridiagonal(matrix)
        self.squares = [0.0, *off**2]
        self.size = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
        self.tolerance = max(self.size * PRECISION, np.finfo(float).tiny)

    def above(self, shift: float) -> int:
        """Number of eigenvalues above ``shift``: the positive pivots of the shifted matrix's LDLᵀ factors."""
        count, pivot = 0, 1.0
        for entry, square in zip(self.diagonal, self.squares):
            pivot = entry - shift - square / pivot
            if pivot == 0:
                pivot = -self.tolerance * PRECISION or -np.finfo(float).tiny
            count += pivot > 0
        return count

    def isolate(self, number: int) -> tuple[float, float]:
        """Bounds that hold eigenvalue ``number`` and no other, or only others equal within the tolerance."""
        low, high = -self.size - self.tolerance, self.size + self.tolerance
        while high - low > self.tolerance:
            if self.above(low) == number and self.above(high) == number - 1:
                break
            low, high = self.halve(number, low, high)
        return low, high

    def halve(self, number: int, low: float, high: float) -> tuple[float, float]:
        middle = (low + high) / 2
        return (middle, high) if self.above(middle) >= number else (low, middle)

    def certified(self, number: int, value: float) -> bool:
        return self.above(value + self.tolerance) < number <= self.above(value - self.tolerance)

    def leading(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` largest eigenvalues and their unit eigenvectors, as rows."""
        count = min(count, len(self.matrix))
        if not self.size:  # nothing varies, and any directions serve
            return np.zeros(count), np.eye(len(self.matrix))[:count]
        values, vectors = [], np.empty((0, len(self.matrix)))
        for number in range(1, count + 1):
            value, vector = self._find(number, vectors)
            values.append(value)
            vectors = np.vstack([vectors, vector])
        return np.array(values), vectors

    def _find(self, number: int, known: np.ndarray) -> tuple[float, np.ndarray]:
        """Rayleigh quotient iteration from inside the bounds, which halve whenever it leaves them."""
        low, high = self.isolate(number)
        vector = _apart(np.random.default_rng(number).standard_normal(len(self.matrix)), known)
        shift = (low + high) / 2
        for _ in range(200):
            vector = _apart(self._solve(shift, vector), known)
            value = float(vector @ self.matrix @ vector)
            residual = np.linalg.norm(self.matrix @ vector - value * vector)
            if residual <= self.tolerance and self.certified(number, value):
                # One more step removes what the last shift's error left.
                vector = _apart(self._solve(value, vector), known)
                return float(vector @ self.matrix @ vector), vector
            if low <= value <= high and residual < high - low:
                shift = value
            else:
                low, high = self.halve(number, low, high)
                shift = (low + high) / 2
        raise ArithmeticError(f"eigenvalue {number} did not converge")

    def _solve(self, shift: float, vector: np.ndarray) -> np.ndarray:
        identity = np.eye(len(self.matrix))
        while True:
            try:
                return np.linalg.solve(self.matrix - shift * identity, vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                shift += self.tolerance * PRECISION + np.spacing(abs(shift))


def _apart(vector: np.ndarray, known: np.ndarray) -> np.ndarray:
    """A unit vector orthogonal to the known ones; twice, against rounding."""
    for _ in range(2):
        vector = vector / np.linalg.norm(vector)
        vector = vector - known.T @ (known @ vector)
    return vector / np.linalg.norm(vector)


@dataclass(frozen=True)
class Whitening:
    """A fitted model: components (rows), their variances, and what they were fitted on."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Distances from the mean; the subtraction is exact."""
        return (self.rows * vectors - self.sums) / self.rows

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """One column per component; NaN for components without variance."""
        flat = self.variances <= PRECISION * self.total_variance
        scale = np.sqrt(np.where(flat, np.nan, self.variances))
        return self.centred(vectors) @ self.components.T / scale

    def whitened(self, vector: Column) -> Column:
        """A vector's whitened components, as ``array<double>``; NULL where a component has no variance."""

        @arrow_udf("array<double>")
        def projected(vectors: pa.Array) -> pa.Array:
            values = self.project(_rows(vectors))
            ends = np.arange(len(values) + 1, dtype=np.int32) * len(self.variances)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), from_pandas=True))

        return projected(vector)

    def deviation(self, vector: Column) -> Column:
        """Squared distance from the mean times the squared number of rows, exact, as ``decimal(38,0)``."""

        @arrow_udf("decimal(38,0)")
        def distance(vectors: pa.Array) -> pa.Array:
            apart = self.rows * _rows(vectors) - self.sums
            if np.square(apart, dtype=float).sum(axis=1).max(initial=0.0) < 2.0**62:
                return pa.array(np.square(apart).sum(axis=1)).cast(pa.decimal128(38, 0))
            return pa.array([sum(entry * entry for entry in row) for row in apart.tolist()]).cast(pa.decimal128(38, 0))

        return distance(vector)

    def identity_error(self, vectors: DataFrame) -> float:
        """Largest difference between the whitened rows' covariance and the identity, measured on the rows."""
        with_variance = self.variances > PRECISION * self.total_variance

        def products(batch: np.ndarray) -> np.ndarray:
            values = self.project(batch)[:, with_variance]
            values = np.hstack([values, np.ones((len(values), 1))])
            return values.T @ values

        size = int(with_variance.sum())
        moments = _totals(vectors, products, "double").reshape(size + 1, size + 1) / self.rows
        covariance = moments[:size, :size] - np.outer(moments[size, :size], moments[size, :size])
        return float(np.abs(covariance - np.eye(size)).max(initial=0.0))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the only column of ``vectors``, arrays of whole numbers of one length; None without rows.

    Two passes: exact sums first, then products of distances from the mean.  Repeated rows count each.
    """
    sums = _totals(vectors, lambda batch: np.append(batch.sum(axis=0), len(batch)), "bigint")
    if not len(sums):
        return None
    rows, sums = int(sums[-1]), sums[:-1]
    mean_free = Whitening(rows, sums, np.empty((0, len(sums))), np.empty(0), 0.0)

    def products(batch: np.ndarray) -> np.ndarray:
        apart = mean_free.centred(batch)
        return apart.T @ apart

    covariance = _totals(vectors, products, "double").reshape(len(sums), -1) / rows
    covariance = (covariance + covariance.T) / 2
    variances, found = Spectrum(covariance).leading(components)
    return Whitening(rows, sums, found, variances, float(np.trace(covariance)))

"""Whitening of embeddings along their leading principal components.

Spark sums the vectors and their centred products; the covariance matrix, whose size
depends on the dimensions alone, is analysed in one place. Its leading eigenvalues are found by
slicing the spectrum: the signs of the pivots of an LDLᵀ factorisation of the
shifted matrix tell how many eigenvalues lie above the shift, so halving an interval
isolates each one. Rayleigh quotient iteration then converges to it cubically, and
the counts on both sides certify its number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoints.session import new_workspace

COMPONENTS = 8
#: Entries become whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000


def whole_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a valid vector of this length, and their vectors as whole numbers."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False).to_numpy(zero_copy_only=False))
    values = pc.list_flatten(column.take(pa.array(rows))).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    scaled = np.floor(SCALE * values)
    valid = (np.abs(scaled) < 2.0**52).all(1)  # false for null, NaN and infinite entries
    return rows[valid], scaled[valid].astype(np.int64) + SHIFT


def totals(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Number and sums of the valid vectors of the most frequent length; ties go to the longer one."""

    def summed(batches):
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            lengths = pc.unique(pc.list_value_length(batch.column(0))).to_pylist()
            for length in filter(None, lengths):
                _, x = whole_vectors(batch.column(0), length)
                n, sums = found.get(length, (0, 0))
                found[length] = n + len(x), sums + x.sum(0)
        for length, (n, sums) in found.items():
            if n:
                yield pa.RecordBatch.from_pydict({"length": [length] * length, "at": list(range(length)), "n": [n] * length, "total": sums})

    parts = vectors.select(column).mapInArrow(summed, "length long, at long, n long, total long")
    sums = parts.groupBy("length", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    best = sums.groupBy("length").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "total"))).alias("sums")).orderBy(F.desc("n"), F.desc("length")).first()
    return (0, np.zeros(0, np.int64)) if best is None else (best.n, np.array([x.total for x in best.sums], np.int64))


def covariance(vectors: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance matrix of the valid vectors, which are centred before they are multiplied."""
    size = len(sums)
    upper = np.triu_indices(size)

    def multiplied(batches):
        total = np.zeros((size, size))
        for batch in batches:
            x = whole_vectors(batch.column(0), size)[1] - sums / n
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["entry", "product"])

    found = vectors.select(column).mapInArrow(multiplied, "entry long, product double").groupBy("entry").agg(F.sum("product").alias("product"))
    matrix = np.zeros((size, size))
    for row in found.collect():
        i, j = upper[0][row.entry], upper[1][row.entry]
        matrix[i, j] = matrix[j, i] = row.product / n
    return matrix


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if v @ v > 0:
            v *= np.sqrt(2 / (v @ v))
            a[k + 1 :] -= np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_above(shift: float, diagonal: np.ndarray, beside: np.ndarray) -> int:
    """How many eigenvalues exceed the shift: the positive pivots of LDLᵀ of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for i, d in enumerate(diagonal):
        pivot = d - shift - (beside[i - 1] ** 2 / pivot if i else 0.0)
        pivot = pivot if abs(pivot) > tiny else -tiny
        count += pivot > 0
    return count


def _solved(matrix: np.ndarray, shift: float, step: float, x: np.ndarray) -> np.ndarray:
    """x divided by the shifted matrix; a shift that makes it singular moves on by a step."""
    while True:
        try:
            return np.linalg.solve(matrix - shift * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:
            shift += step


def leading_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero to rounding are left out, so there may be fewer. Vectors of
    equal eigenvalues are any orthogonal ones.
    """
    size = len(matrix)
    norm = np.abs(matrix).sum(1).max(initial=0.0)
    error = 4 * size * np.finfo(float).eps * norm
    sliced = tridiagonal(matrix)
    values, vectors = np.zeros(0), np.zeros((0, size))
    rng = np.random.default_rng(0)

    def cleared(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - vectors.T @ (vectors @ x)
        return x / np.linalg.norm(x)

    for number in range(min(count, size)):
        low, high = 0.0, norm + error
        if eigenvalues_above(error, *sliced) <= number:
            break
        while True:
            for _ in range(4):  # the interval always holds the eigenvalue of this number
                middle = (low + high) / 2
                low, high = (middle, high) if eigenvalues_above(middle, *sliced) > number else (low, middle)
            alone = eigenvalues_above(low, *sliced) - eigenvalues_above(high, *sliced) == 1
            if not alone and high - low > error:
                continue
            x, value = cleared(rng.normal(size=size)), (low + high) / 2
            for step in range(12):
                x = cleared(_solved(matrix, value, error / 16, x))
                if step:  # the first step pulls the vector towards the interval
                    value = x @ matrix @ x
                if np.linalg.norm(matrix @ x - value * x) <= error:
                    break
            certain = eigenvalues_above(value - 2 * error, *sliced) > number >= eigenvalues_above(value + 2 * error, *sliced)
            if certain or high - low <= error:
                break
        values, vectors = np.append(values, value), np.vstack([vectors, x])
    return values, vectors


@dataclass
class Whitening:
    """What turns a vector into its whitened components."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of whole-number vectors."""
        return (x - self.sums / self.n) @ self.components.T / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each vector, the exact sum over dimensions of (n * x - sums) squared."""
        d = self.n * x - self.sums
        if not d.size or len(self.sums) * int(np.abs(d).max()) ** 2 < 2**63:
            return (d * d).sum(1).tolist()
        high, low = d >> 24, d & (2**24 - 1)
        squares = ((high.astype(object) ** 2).sum(1), (high.astype(object) * low).sum(1), (low * low).sum(1).tolist())
        return [(int(a) << 48) + (int(b) << 25) + c for a, b, c in zip(*squares, strict=True)]


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The whitening of all valid vectors."""
    n, sums = totals(vectors, column)
    matrix = covariance(vectors, column, n, sums) if n else np.zeros((0, 0))
    values, found = leading_components(matrix, components)
    return Whitening(n, sums, values, found, values / (np.trace(matrix) or 1.0))


def whitened(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """vec_id, deviation and whitened (an array of components) of every valid vector, and the fit.

    Valid vectors have the most frequent length and only finite entries; other rows are
    left out, rows without a vec_id are not. Without a direction in which vectors
    differ, the arrays are empty.
    """
    model = fit(vectors, column, components)

    def projected(batches):
        for batch in batches:
            rows, x = whole_vectors(batch.column("vector"), len(model.sums))
            out = model.project(x)
            bounds = np.arange(len(x) + 1, dtype=np.int32) * out.shape[1]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(model.deviations(x), pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(out.ravel())),
            ], ["vec_id", "deviation", "whitened"])

    source = vectors.select(F.col("vec_id").cast("long"), F.col(column).alias("vector"))
    if not model.n:
        source = source.limit(0)
    path = new_workspace(vectors.sparkSession, "whitened")
    source.mapInArrow(projected, "vec_id long, deviation decimal(38,0), whitened array<double>").write.parquet(path)
    return vectors.sparkSession.read.parquet(path), model


def identity_error(table: DataFrame, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity: its largest deviation."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return 0.0
    found = table.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    return max(abs(x - (i == j)) for x, (i, j) in zip(found, pairs, strict=True))

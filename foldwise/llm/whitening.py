"""Whiten vectors along the leading components of their covariance.

The covariance is summed over the distinct vectors, centred first, one partial matrix a task. Its leading eigenvectors
come from a Householder tridiagonal form: a Sturm count of the eigenvalues below a point lets bisection find
each one, inverse iteration finds its vector, and vectors of close eigenvalues are kept orthogonal. The components
are few numbers, so every task gets them and projects its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.session import new_work_dir

_EPS = np.finfo(float).eps
#: Rows that a task turns into floating point at a time.
ROWS = 4096


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) with ``matrix`` = q @ T @ q.T, by Householder reflections."""
    a, n = np.array(matrix, float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        x = a[k + 1 :, k].copy()
        norm = np.linalg.norm(x)
        if norm == 0:
            continue
        side = np.copysign(norm, x[0])
        x[0] += side
        x /= np.linalg.norm(x)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ x
        w = p - (x @ p) * x
        rest -= 2 * (np.outer(x, w) + np.outer(w, x))
        a[k, k + 1] = -side
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a symmetric tridiagonal matrix lie below each point."""
    squares = np.append(0.0, off**2)
    tiny = np.finfo(float).tiny / _EPS
    pivot, count = np.ones(len(points)), np.zeros(len(points), int)
    for own, square in zip(diagonal, squares):
        pivot = own - points - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, falling, by bisection of the interval that holds them all."""
    around = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    rank = len(diagonal) - np.arange(k)  # an upper bound has at least so many eigenvalues below it
    high += np.maximum(np.abs(high), np.abs(low)) * _EPS * 4 + np.finfo(float).tiny
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below = count_below(diagonal, off, middle) >= rank
        low, high = np.where(below, low, middle), np.where(below, middle, high)


def _solver(diagonal: np.ndarray, off: np.ndarray, value: float):
    """A function that solves (T - value) x = b, by elimination with row exchanges."""
    n, scale = len(diagonal), max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    main, up, far = diagonal - value, np.append(off, 0.0), np.zeros(n)
    factor, swap = np.zeros(n), np.zeros(n, bool)
    for i in range(n - 1):
        under = off[i]
        if abs(under) > abs(main[i]):
            swap[i] = True
            factor[i] = main[i] / under
            main[i], up[i], far[i], main[i + 1], up[i + 1] = under, main[i + 1], up[i + 1], up[i] - factor[i] * main[i + 1], -factor[i] * up[i + 1]
        elif main[i] != 0:
            factor[i] = under / main[i]
            main[i + 1] -= factor[i] * up[i]
    main = np.where(np.abs(main) < _EPS * scale, np.copysign(_EPS * scale, main), main)

    def solve(b: np.ndarray) -> np.ndarray:
        x = b.copy()
        for i in range(n - 1):
            if swap[i]:
                x[i], x[i + 1] = x[i + 1], x[i]
            x[i + 1] -= factor[i] * x[i]
        for i in range(n - 1, -1, -1):
            known = (up[i] * x[i + 1] if i + 1 < n else 0) + (far[i] * x[i + 2] if i + 2 < n else 0)
            x[i] = (x[i] - known) / main[i]
        return x

    return solve


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    k = min(k, len(matrix))
    diagonal, off, q = tridiagonal(matrix)
    values = leading_values(diagonal, off, k)
    close = 1e-3 * max(np.abs(values).max(initial=0), np.finfo(float).tiny)
    random, vectors = np.random.default_rng(1), []
    for i, value in enumerate(values):
        # A cluster is a chain of eigenvalues, each close to the one before.
        first = i
        while first > 0 and values[first - 1] - values[first] <= close:
            first -= 1
        solve, x = _solver(diagonal, off, value), random.standard_normal(len(diagonal))
        for _ in range(5):
            x = solve(x / np.linalg.norm(x))
            for _ in range(2):
                for other in vectors[first:i]:
                    x -= (other @ x) * other
        vectors.append(x / np.linalg.norm(x))
    return values, np.array(vectors).reshape(k, -1) @ q.T


@dataclass(frozen=True)
class Whitening:
    """Fitted components: ``n`` distinct vectors with sums ``sums``, eigenvalues ``values`` and unit ``components`` as rows."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float

    @property
    def projection(self) -> np.ndarray:
        """Turns a centred vector into whitened values, one column each."""
        return self.components.T / np.sqrt(self.values)


def _matrix(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Whole-number vectors of a batch as matrices of a bounded number of rows."""
    values = vectors.flatten().to_numpy().reshape(len(vectors), width)
    for low in range(0, len(values), ROWS):
        yield values[low : low + ROWS]


def _covariance(fit: DataFrame, n: int, mean: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of their projections, with divisor n; only its upper half is shuffled."""
    width = len(mean)
    size = width if project is None else project.shape[1]
    row, column = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for values in _matrix(batch.column(0), width):
                centred = values - mean
                centred = centred if project is None else centred @ project
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])], ["i", "j", "total"])

    out = np.zeros((size, size))
    for i, j, total in fit.mapInArrow(run, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).toLocalIterator():
        out[i, j] = out[j, i] = total / n
    return out


def _padded(rows: DataFrame, width: int) -> DataFrame:
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))


def fit_whitening(rows: DataFrame, k: int = 4) -> Whitening | None:
    """The k leading components of the distinct vectors of ``rows`` (vector array<long>), None if there is no vector.

    Null vectors take no part. Shorter vectors count as if they ended in zeros. Components without variance are left
    out. The distinct vectors are written to the shared work folder, as they are read three times.
    """
    spark = rows.sparkSession
    path = f"{new_work_dir(spark, 'distinct-vectors')}/table"
    rows.select("vector").where("vector is not null").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    n, least, width = fit.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not n:
        return None
    if least < width:
        fit = _padded(fit, width).distinct()
        n = fit.count()
    sums = np.zeros(width, np.int64)
    for position, total in fit.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect():
        sums[position] = total
    mean = sums / n
    covariance = _covariance(fit, n, mean)
    trace = float(np.trace(covariance))
    values, components = leading_components(covariance, k) if width else (np.zeros(0), np.zeros((0, 0)))
    some = values > width * _EPS * trace
    found = Whitening(n, sums, values[some], components[some], trace, 0.0)
    if some.any():
        error = np.abs(_covariance(fit, n, mean, found.projection) - np.eye(some.sum())).max()
        found = Whitening(n, sums, values[some], components[some], trace, float(error))
    return found


def whiten(rows: DataFrame, fitted: Whitening | None) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) of every row (id, vector) and component.

    ``deviation`` is the sum over all positions of (n * x - sum) squared, exact, and null where it exceeds 64 bits.
    ``explained`` is the component's share of the variance, ``identity_error`` the largest difference between the covariance of
    the whitened distinct vectors and the identity. Rows without a vector are left out; repeated rows each count.
    """
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    width, k, mean, project = len(fitted.sums), len(fitted.values), fitted.sums / fitted.n, fitted.projection
    explained = fitted.values / fitted.trace if k else fitted.values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x in _matrix(batch.column(1), width):
                ids = batch.column(0).slice(at, len(x)).take(pa.array(np.repeat(np.arange(len(x)), k)))
                at += len(x)
                fits = ((fitted.n * (x - mean)) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                exact = ((fitted.n * x - fitted.sums) ** 2).sum(1)
                size = len(x) * k
                columns = [ids, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(size, fitted.n)),
                           pa.array(np.repeat(exact, k), mask=np.repeat(~fits, k)), pa.array(((x - mean) @ project).ravel()),
                           pa.array(np.tile(explained, len(x))), pa.array(np.full(size, fitted.identity_error))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return _padded(rows.select("id", "vector").where("vector is not null"), width).mapInArrow(run, schema)

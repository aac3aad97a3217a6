"""Whitening of embeddings: principal components with unit variance.

Tasks add up the products of centred vectors, so only one matrix of the
vector's length squared reaches the driver. Its eigenvectors are found by
contour integration. Inertia counts cut the axis of eigenvalues into short
intervals. For each interval a quadrature of complex shifted solves along a
circle around it gives a filter that keeps the eigenvectors inside, and
Rayleigh-Ritz steps on the filtered space extract them. An interval is done
when as many eigenvectors are found as the inertia counts promise. Intervals
are independent, so each is one Spark task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.vectors import fixed_point, numbers, tree_reduce, whole_vectors

#: Quadrature points on the upper half of each circle; the lower half mirrors them.
POINTS = 8
#: An interval with more eigenvalues is halved.
PER_INTERVAL = 8
#: Eigenvalues below this part of the largest possible one count as no variance.
NO_VARIANCE = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, by reflections."""
    a, n = matrix.copy(), len(matrix)
    for k in range(n - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        square = mirror @ mirror
        if square > 0:
            reflect = lambda block: block - np.outer(mirror, mirror @ block) * (2 / square)
            a[k + 1 :, k:] = reflect(a[k + 1 :, k:])
            a[k:, k + 1 :] = reflect(a[k:, k + 1 :].T).T
    return np.diag(a).copy(), np.diag(a, -1).copy()


def inertia(matrix: np.ndarray) -> Callable[[float], int]:
    """A function that counts the eigenvalues above a shift.

    They are as many as the positive pivots of the shifted matrix, whose
    tridiagonal form makes each count cheap.
    """
    diagonal, beside = tridiagonal(matrix)
    squares = np.concatenate([[0.0], beside**2])
    tiny = np.finfo(float).tiny ** 0.5

    def above(shift: float) -> int:
        pivot, count = 1.0, 0
        for d, s in zip(diagonal.tolist(), squares.tolist()):
            pivot = d - shift - s / pivot or tiny
            count += pivot > 0
        return count

    return above


def intervals(above: Callable[[float], int], low: float, high: float, want: int) -> list[tuple[float, float, int]]:
    """Intervals with the ``want`` largest eigenvalues or more, and how many each holds."""
    found, waiting, total = [], [(low, high)], 0
    while waiting and total < want:
        a, b = waiting.pop()
        inside = above(a) - above(b)
        if inside and (inside <= PER_INTERVAL or b - a <= 1e-9 * high):
            found.append((a, b, inside))
            total += inside
        elif inside:
            middle = (a + b) / 2
            waiting += [(a, middle), (middle, b)]
    return found


def eigenpairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues in an interval and their unit eigenvectors, one a row."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    keep = np.zeros((size, size))
    for angle in np.pi * (np.arange(POINTS) + 0.5) / POINTS:
        step = radius * np.exp(1j * angle)
        keep += (step * np.linalg.solve((centre + step) * np.eye(size) - matrix, np.eye(size))).real / POINTS
    norm = np.linalg.norm(matrix)
    space = np.random.default_rng(0).normal(size=(size, min(size, 2 * count + 8)))
    for _ in range(500):
        space = np.linalg.qr(keep @ space)[0]
        values, turn = np.linalg.eigh(space.T @ matrix @ space)
        space = space @ turn
        rest = np.linalg.norm(matrix @ space - space * values, axis=0)
        best = np.argsort(np.where(np.abs(values - centre) <= radius + 1e-13 * norm, rest, np.inf))[:count]
        if (rest[best] <= 1e-14 * norm).all() and (np.abs(values[best] - centre) <= radius + 1e-13 * norm).all():
            return values[best], space[:, best].T
    raise ArithmeticError(f"found fewer than {count} eigenvectors between {low} and {high}")


def principal_components(spark: SparkSession, matrix: np.ndarray, want: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``want`` largest eigenvalues, falling, and their unit eigenvectors, one a row.

    Directions without variance are left out.
    """
    high = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    size = len(matrix)
    found = intervals(inertia(matrix), high * NO_VARIANCE, high, want) if high > 0 else []
    if not found:
        return np.zeros(0), np.zeros((0, size))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values, vectors = eigenpairs(matrix, row["low"], row["high"], row["inside"])
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(vectors.tolist(), pa.list_(pa.float64()))], ["value", "vector"])

    asked = spark.createDataFrame(found, "low double, high double, inside int").repartition(len(found))
    pairs = asked.mapInArrow(solve, "value double, vector array<double>").orderBy(F.desc("value")).limit(want).collect()
    return np.array([p.value for p in pairs]), np.array([p.vector for p in pairs])


def _products(rows: DataFrame, column: str, size: int, turn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the products of ``turn(vector)`` and 1 with each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                values = turn(numbers(batch.column(0).slice(start, 2048)))
                values = np.column_stack([values, np.ones(len(values))])
                total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    return tree_reduce(rows.select(column).mapInArrow(run, "sums binary"), np.zeros((size + 1, size + 1)), np.add)


def _covariance(products: np.ndarray) -> np.ndarray:
    mean = products[-1, :-1] / products[-1, -1]
    return products[:-1, :-1] / products[-1, -1] - np.outer(mean, mean)


def whiten(
    rows: DataFrame, components: int = 32, steps: int = 64, offset: int = 0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Whiten fixed-point vectors: ``id``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Each entry becomes the whole number ``floor(steps * entry) + offset``, so
    that sums over any number of rows are exact and the same in every run.

    ``whitened`` and ``explained`` hold one value per component, by falling
    variance: the centred vector along the component divided by its standard
    deviation, and the component's share of all variance. ``deviation`` is the
    exact sum over dimensions of ``(n * x - sum)`` squared and ``n`` the number
    of vectors. ``identity_error`` is the largest distance of an entry of the
    whitened vectors' covariance from the identity.

    Null vectors, vectors with an entry that is null or not finite, and
    vectors of another length than most drop. Rows that repeat each count. Components without variance are left
    out, so equal vectors, a single vector or an empty table give empty lists
    or no row. A deviation that no long can hold ends the job with an error.
    """
    spark = rows.sparkSession
    kept = whole_vectors(rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")), "x").select("id", fixed_point("x", steps, offset).alias("x"))
    sums = kept.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("*").alias("n")).orderBy("i").collect()
    n, size = (sums[0].n if sums else 0), len(sums)
    total = np.array([r.s for r in sums], np.int64)
    # The mean in two parts, so that large numbers leave no rounding behind.
    base, rest = (total // n, total % n) if n else (total, total)
    centred = lambda x: (x - base) - rest / n
    matrix = _covariance(_products(kept, "x", size, centred)) if n else np.zeros((0, 0))
    values, vectors = principal_components(spark, matrix, components) if n else (np.zeros(0), matrix)
    turn = (vectors / np.sqrt(values)[:, None]).T
    error = 0.0
    if len(values):
        white = _covariance(_products(kept, "x", len(values), lambda x: centred(x) @ turn))
        error = float(np.abs(white - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                x = numbers(part.column(1))
                off = n * (x - base) - rest
                if (np.square(off.astype(float)).sum(axis=1) > 2.0**63 * (1 - 1e-9)).any():
                    raise OverflowError("a vector's deviation is too large for a long")
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(values), (centred(x) @ turn).ravel())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array((off * off).sum(axis=1)), lists], ["id", "deviation", "whitened"])

    kind = kept.schema["id"].dataType.simpleString()
    shares = F.lit((values / np.trace(matrix)).tolist()) if len(values) else F.array().cast("array<double>")
    return kept.mapInArrow(run, f"id {kind}, deviation long, whitened array<double>").select(
        "id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))

"""Whitening embeddings: leading principal components scaled to unit variance, without correlation.

Components become fixed-point integers, so sums over all vectors are exact.  Two
passes over the vectors give the sums and the covariance, centred before it is
multiplied; a task returns matrices of the vectors' width squared, never vectors.
The driver takes the covariance apart:

1. Householder reflections turn it into a tridiagonal matrix;
2. Sturm counts say how many eigenvalues lie below a number, so halving intervals
   finds each of the leading ones;
3. inverse iteration gives their vectors, those of close eigenvalues being kept
   perpendicular to each other, and the reflections turn them back.

Tasks then project every vector.  A third pass measures how far the covariance of
what they return lies from the identity.

Vectors that are null, or hold a null, infinite, NaN or a component too large for
a 64-bit integer, are left out, and so are those whose length is not the most
frequent one.  Directions in which the vectors do not differ have no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS, SHIFT = 64, 1_000_000
# Beyond this size 64-bit fixed-point values and their sums could overflow.
MAX_COMPONENT = float(1 << 40)
# A direction with less than this part of the largest variance counts as flat.
FLAT = 1e-12
_EPSILON = np.finfo(float).eps


def householder(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal, the one beside it, and the turn ``q`` with ``matrix = q @ tridiagonal @ q.T``."""
    a, size = matrix.copy(), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ mirror, mirror)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each of ``values`` (Sturm's sequence)."""
    tiny = _EPSILON * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0), np.finfo(float).tiny)
    pivot = np.ones_like(values)
    below = np.zeros(len(values), np.int64)
    for d, b in zip(diagonal, np.append(0.0, beside)):
        pivot = d - values - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    place = len(diagonal) - 1 - np.arange(count)
    for _ in range(100):
        middle = (low + high) / 2
        above = count_below(diagonal, beside, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """``x`` with ``(tridiagonal - value) x = right``, by elimination with row exchanges."""
    size = len(diagonal)
    main, upper, second = (diagonal - value).tolist(), [*beside.tolist(), 0.0], [0.0] * size
    lower, x = beside.tolist(), right.tolist()
    tiny = _EPSILON * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0), np.finfo(float).tiny)
    for k in range(size - 1):
        if abs(lower[k]) > abs(main[k]):
            main[k], lower[k] = lower[k], main[k]
            upper[k], main[k + 1] = main[k + 1], upper[k]
            second[k], upper[k + 1] = upper[k + 1], 0.0
            x[k], x[k + 1] = x[k + 1], x[k]
        factor = lower[k] / (main[k] or tiny)
        main[k + 1] -= factor * upper[k]
        upper[k + 1] -= factor * second[k]
        x[k + 1] -= factor * x[k]
    for k in range(size - 1, -1, -1):
        after = (upper[k] * x[k + 1] if k + 1 < size else 0.0) + (second[k] * x[k + 2] if k + 2 < size else 0.0)
        x[k] = (x[k] - after) / (main[k] if abs(main[k]) > tiny else tiny)
    return np.array(x)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, beside, turn = householder(matrix)
    values = leading_eigenvalues(diagonal, beside, min(count, len(matrix)))
    values = values[values > FLAT * max(values[0], 0)] if len(values) and values[0] > 0 else values[:0]
    random, found = np.random.default_rng(1), np.zeros((len(matrix), len(values)))
    first, used = 0, np.inf
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * values[0]:
            first = k
        # Equal eigenvalues are told apart a little, or their vectors would come out the same.
        used = min(value, used - 10 * _EPSILON * values[0])
        x = random.normal(size=len(matrix))
        for _ in range(4):
            x = solve_shifted(diagonal, beside, used, x / np.linalg.norm(x))
            x /= np.abs(x).max()
            for _ in range(2):
                x -= found[:, first:k] @ (found[:, first:k].T @ x)
        found[:, k] = x / np.linalg.norm(x)
    return values, turn @ found


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], width: int, dtype: type) -> np.ndarray:
    """The sum over all rows' vectors of ``measure`` (a batch of them to ``width`` numbers), added task by task."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width, dtype)
        for batch in batches:
            if len(batch):
                total += measure(np.stack(batch["x"].to_numpy()))
        yield pd.DataFrame({"part": [0], "total": [total.tobytes()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum((np.frombuffer(t, dtype) for t in parts["total"]), np.zeros(width, dtype))
        return pd.DataFrame({"part": [0], "total": [total.tobytes()]})

    sums = rows.select("x").mapInPandas(partial, "part long, total binary")
    # Added up in a few tasks first, so the driver gets as many matrices for any number of tasks.
    few = sums.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(32)).cast("long")).groupBy("part").applyInPandas(
        add, "part long, total binary")
    return sum((np.frombuffer(r["total"], dtype) for r in few.toLocalIterator()), np.zeros(width, dtype))


def _with_one(products: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.concatenate([products.ravel(), rows.sum(0)])


def _covariance(rows: DataFrame, transform: Callable[[np.ndarray], np.ndarray], width: int, n: int) -> np.ndarray:
    """The covariance, with divisor ``n``, of the transformed vectors, which ``transform`` centres."""
    def products(x: np.ndarray) -> np.ndarray:
        y = transform(x)
        return _with_one(y.T @ y, y)

    total = _summed(rows, products, width * width + width, np.float64) / n
    # What rounding left of the mean.
    return total[:width * width].reshape(width, width) - np.outer(total[width * width:], total[width * width:])


def squared_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum over all components of ``(n * x - sums) ** 2`` for each row; None beyond 64 bits."""
    top = max(int(np.abs(x).max(initial=0)) * n, int(np.abs(sums).max(initial=0)))
    if 4 * top * top * x.shape[1] < 1 << 63:
        return ((n * x - sums) ** 2).sum(1).tolist()
    # The difference is far smaller than its two sides; where it still is too large, Python's integers serve.
    if 2 * top < 1 << 63:
        apart = n * x - sums
        if int(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 1 << 63:
            return (apart ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return [int(v) if v < 1 << 63 else None for v in exact]


def whiten(rows: DataFrame, count: int = 32) -> DataFrame:
    """A row for every usable row of ``rows`` (vec_id, embedding) and each of the ``count`` leading components.

    vec_id, component (from 1), n (usable vectors), deviation (exact squared
    distance from the mean, times n squared; null beyond 64 bits), whitened, explained (the component's
    share of all variance) and identity_error (of the whole result).
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < MAX_COMPONENT), F.lit(False)))
    fixed = (rows.filter(F.col("embedding").isNotNull() & usable & (F.size("embedding") > 0))
             .select("vec_id", F.transform(vector, lambda c: F.floor(c * STEPS).cast("long") + SHIFT).alias("x")))
    lengths = fixed.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "vec_id long, n long, deviation long, whitened array<double>"
    if lengths is None:
        width, n, values, error, explained = 0, 0, [], 0.0, []
        projected = rows.sparkSession.createDataFrame([], schema)
    else:
        width, n = lengths
        fixed = fixed.filter(F.size("x") == width)
        sums = _summed(fixed, lambda x: x.sum(0), width, np.int64)
        mean = sums / n
        spread = _covariance(fixed, lambda x: x - mean, width, n)
        values, components = leading_components(spread, count)
        scaled = components / np.sqrt(values)
        found = _covariance(fixed, lambda x: (x - mean) @ scaled, len(values), n)
        error = float(np.abs(found - np.eye(len(values))).max(initial=0.0))
        explained = (values / np.trace(spread)).tolist() if len(values) else []

        def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    x = np.stack(batch["x"].to_numpy())
                    yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "n": n,
                                        "deviation": pd.array(squared_deviation(x, n, sums), "Int64"),
                                        "whitened": list((x - mean) @ scaled)})

        projected = fixed.mapInPandas(project, schema)
    shares = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    return (projected.select("vec_id", "n", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))

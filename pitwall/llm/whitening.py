"""Whitening of vectors: uncorrelated coordinates of equal variance.

Entries are counted in steps, as whole numbers, so sums and deviations are exact. The
covariance is taken over the distinct vectors, block by block: each task centres its
vectors and multiplies them, and Spark adds up the products row by row. Only matrices
of the vectors' length squared reach the driver, which finds the leading components:
Householder reflections make the covariance tridiagonal, bisection on Sturm counts
finds its largest eigenvalues, and inverse iteration their vectors, made orthogonal
again where eigenvalues lie close. The projection goes out to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import fresh
from pitwall.session import stored

#: Vectors that a task multiplies at a time.
BLOCK = 4096
#: An entry of more steps counts as not finite, as its sums would not be exact.
MOST_STEPS = 1 << 40
#: Components with a smaller share of the leading variance are rounding errors.
LEAST_SHARE = 1e-11
RESULT = "struct<n: long, deviation: long, whitened: array<double>, explained: array<double>, identity_error: double>"


@dataclass
class Whitening:
    """Number, sums, leading components (one a row, over the root of their variance)
    and their shares of the variance, for distinct vectors of one length."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean: whole steps first, which is exact."""
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of squares of ``n * x - sums``; null where it has more than 63 bits."""
        whole, rest = np.divmod(self.sums, self.n)
        near = x - whole
        size = self.n * near.astype(float) - rest
        fits = (size * size).sum(1) < 2.0 ** 63 * (1 - 1e-9)
        off = self.n * np.where(fits[:, None], near, 0) - np.where(fits[:, None], rest, 0)
        return pa.array((off * off).sum(1), mask=~fits)


def in_steps(vector: Column, per_unit: int, shift: int) -> Column:
    """A vector as whole numbers of steps; null if it is null or any entry is null or
    not finite."""
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) * per_unit < MOST_STEPS))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * per_unit) + shift))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of a task as matrices, one length each."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            column = batch.column(0).slice(at, BLOCK)
            size = column.value_lengths().to_numpy()
            for length in np.unique(size).tolist():
                own = column.filter(pa.array(size == length))
                yield own.flatten().to_numpy().reshape(-1, length)


def summed(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray | None], kind: str) -> dict[int, np.ndarray]:
    """For each length of ``vectors``, the sum of the matrices that ``products`` makes
    of their blocks. Tasks add up their own, then Spark adds each row over all tasks."""
    def partial(batches):
        totals = {}
        for x in _blocks(batches):
            made = products(x)
            if made is not None:
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + made
        for length, total in totals.items():
            yield pa.RecordBatch.from_pydict({
                "length": np.full(len(total), length), "place": np.arange(len(total)), "row": list(total)})

    def add(table: pa.Table) -> pa.Table:
        total = sum(row.values.to_numpy() for row in table.column("row").combine_chunks())
        return pa.table({"length": table.column("length")[:1], "place": table.column("place")[:1], "row": [total]})

    schema = f"length long, place long, row array<{kind}>"
    rows = vectors.mapInArrow(partial, schema).groupBy("length", "place").applyInArrow(add, schema).collect()
    return {length: np.array([r.row for r in sorted(rows, key=lambda r: r.place) if r.length == length])
            for length in {r.length for r in rows}}


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, float]]]:
    """Diagonal, off-diagonal and Householder reflections (direction and factor) of a
    symmetric matrix."""
    a, steps = a.astype(float).copy(), []
    off = np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 1):
        v = a[k + 1:, k].copy()
        off[k] = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= off[k]
        length = v @ v
        factor = 2 / length if length else 0.0
        rest = a[k + 1:, k + 1:]
        w = factor * (rest @ v)
        w -= factor / 2 * (w @ v) * v
        rest -= np.outer(v, w) + np.outer(w, v)
        steps.append((v, factor))
    return np.diag(a).copy(), off, steps


def largest(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling. The signs of
    its pivots less x tell how many lie below x; halving does the rest."""
    around = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    size = np.max(np.abs(diagonal) + around) or 1.0
    low, high = np.full(count, np.min(diagonal - around)), np.full(count, np.max(diagonal + around))
    wanted, least = len(diagonal) - np.arange(count), np.finfo(float).eps ** 2 * size
    squares = np.append(0, off * off)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low < least)):
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for d, s in zip(diagonal, squares):
            pivot = d - middle - s / pivot
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        enough = below >= wanted
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)


def solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchange; pivots below
    ``least`` count as ``least``."""
    n, x = len(diagonal), right.tolist()
    d, upper, lower = diagonal.tolist(), [*off.tolist(), 0.0], off.tolist()
    second = [0.0] * n
    for i in range(n - 1):
        if abs(lower[i]) > abs(d[i]):
            d[i], upper[i], second[i], d[i + 1], upper[i + 1], low = (
                lower[i], d[i + 1], upper[i + 1], upper[i], 0.0, d[i])
            x[i], x[i + 1] = x[i + 1], x[i]
        else:
            low = lower[i]
        if abs(d[i]) < least:
            d[i] = least
        share = low / d[i]
        d[i + 1] -= share * upper[i]
        upper[i + 1] -= share * second[i]
        x[i + 1] -= share * x[i]
    if abs(d[-1]) < least:
        d[-1] = least
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - (upper[i] * x[i + 1] if i + 1 < n else 0) - (second[i] * x[i + 2] if i + 2 < n else 0)) / d[i]
    return np.array(x)


def leading(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors, one a row, each with its largest entry positive."""
    diagonal, off, steps = tridiagonal(a)
    values = largest(diagonal, off, min(count, len(a)))
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    random, vectors, first = np.random.default_rng(0), np.zeros((len(values), len(a))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * size:
            first = k
        x = random.standard_normal(len(a))
        for _ in range(4):
            x = solve(diagonal - value, off, x / np.linalg.norm(x), np.finfo(float).eps * size)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= vectors[first:k].T @ (vectors[first:k] @ x)
        vectors[k] = x / np.linalg.norm(x)
    for k in range(len(steps) - 1, -1, -1):
        v, factor = steps[k]
        vectors[:, k + 1:] -= factor * np.outer(vectors[:, k + 1:] @ v, v)
    most = vectors[np.arange(len(vectors)), np.abs(vectors).argmax(1)]
    return values, vectors * np.sign(most)[:, None]


def fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """A whitening for each length of ``vectors``, whose one column holds distinct
    vectors of whole numbers."""
    sums = summed(vectors, lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]) if x.size else None, "long")
    out = {length: Whitening(int(s[1, 0]), s[0], np.zeros((0, length)), np.zeros(0)) for length, s in sums.items()}

    def squares(x):
        centred = out[x.shape[1]].centred(x) if x.size else None
        return None if centred is None else centred.T @ centred

    for length, total in summed(vectors, squares, "double").items():
        covariance = total / out[length].n
        values, found = leading(covariance, components)
        real = values > LEAST_SHARE * values[0]
        out[length].projection = found[real] / np.sqrt(values[real])[:, None]
        out[length].explained = values[real] / np.trace(covariance) if real.any() else values[real]

    def whitened_squares(x):
        if not x.size or not len(out[x.shape[1]].projection):
            return None
        y = out[x.shape[1]].centred(x) @ out[x.shape[1]].projection.T
        return y.T @ y

    for length, total in summed(vectors, whitened_squares, "double").items():
        out[length].identity_error = float(np.abs(total / out[length].n - np.eye(len(total))).max())
    return out


def whitened(vectors: DataFrame, column: str = "embedding", components: int = 16, per_unit: int = 64,
             shift: int = 0) -> DataFrame:
    """``vectors`` with a last column ``whitening`` (with underscores after it if there is
    one already): ``n`` (distinct vectors that the fit used), ``deviation`` (sum of squares of n times
    the vector less the sum of all), ``whitened`` (its coordinates on up to ``components``
    components, largest variance first), ``explained`` (their shares of the variance) and
    ``identity_error`` (largest error of the coordinates' covariance).

    Vectors are taken in steps, ``per_unit`` to one, plus ``shift``. Rows whose vector is
    null, empty, or holds a null, an infinite number or none are left out, as are numbers of
    2**40 steps or more. Repeated vectors count once in the fit and get equal results.
    Vectors of another length have a fit of their own. Components without variance are
    left out, so a table of equal vectors gives none. ``deviation`` is null where it
    exceeds 63 bits.
    """
    inside = fresh(vectors, "_steps")
    rows = (vectors.withColumn(inside, in_steps(F.col(column), per_unit, shift))
            .where(F.col(inside).isNotNull() & (F.size(inside) > 0)))
    fits = fit(stored(rows.select(inside).distinct(), "vectors"), components)
    known = vectors.sparkSession.sparkContext.broadcast(fits)

    @F.arrow_udf(RESULT)
    def project(column: pa.Array) -> pa.Array:
        size, parts, order = column.value_lengths().to_numpy(), [], []
        for length in np.unique(size).tolist():
            own, model = np.flatnonzero(size == length), known.value[length]
            x = column.take(pa.array(own)).flatten().to_numpy().reshape(-1, length)
            y = model.centred(x) @ model.projection.T
            ends = pa.array(np.arange(len(x) + 1) * y.shape[1], pa.int32())
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.full(len(x), model.n)), model.deviation(x),
                 pa.ListArray.from_arrays(ends, pa.array(y.ravel())),
                 pa.ListArray.from_arrays(ends, pa.array(np.tile(model.explained, len(x)))),
                 pa.array(np.full(len(x), model.identity_error))],
                ["n", "deviation", "whitened", "explained", "identity_error"]))
            order.append(own)
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(order))))

    return rows.withColumn(fresh(vectors, "whitening"), project(F.col(inside))).drop(inside)

"""Embedding whitening: project vectors on their principal components and scale each to unit variance.

All statistics come from whole numbers, so they are exact and don't depend on the order of rows. Every entry c becomes
x = floor(64 c) + 1,000,000, and each distinct vector counts once. Sums of squares are taken of every dimension and of the
sum of every two dimensions, all centred first. The polarisation identity gives each covariance from them:

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

What leaves the executors are those sums: d (d + 1) / 2 numbers for vectors of d entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.sinks import write_table

SCALE, OFFSET = 64, 1_000_000
#: Entries further from 0 count as this, so that sums of squares fit 38 digits.
LIMIT = float(1 << 40)
COMPONENTS = 16
TOTALS = "a int, b int, total decimal(38,0)"


def whole_numbers(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``x``, without rows whose vector is null, empty, or holds a null or an entry that isn't finite.

    Vectors of another length than most have no place in the same space and are left out too.
    """
    c = F.transform(column, lambda v: v.cast("double"))
    usable = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(c) > 0)
    x = F.transform(c, lambda v: F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), v)) * SCALE) + OFFSET)
    rows = vectors.filter(F.coalesce(usable, F.lit(False))).withColumn("x", x)
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.filter(F.size("x") == (lengths["d"] if lengths else 0))


def matrix(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)


def exact(values: np.ndarray, terms: int) -> np.ndarray:
    """The values as 64-bit integers if that many squares of twice their size can be summed in them, else as Python's."""
    return values if 4 * float(np.abs(values).max(initial=0)) ** 2 * terms < 2 ** 62 else values.astype(object)


def _totals(a, b, total) -> pa.RecordBatch:
    return pa.record_batch({"a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()),
                            "total": pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))})


@dataclass
class Moments:
    """Of n distinct vectors: a whole number near each mean, and exact sums and products of the distances from it."""

    n: int
    centre: np.ndarray
    sums: list[int]
    squares: dict[tuple[int, int], int]  # (a, a): of dimension a; (a, b): of the sum of dimensions a and b

    def covariance(self) -> np.ndarray:
        """Exact up to the last division."""
        def variance(a: int, b: int) -> int:  # times n squared
            total = self.sums[a] + (self.sums[b] if a != b else 0)
            return self.n * self.squares[a, b] - total * total

        d = len(self.sums)
        out = np.empty((d, d))
        for a in range(d):
            out[a, a] = variance(a, a) / self.n ** 2
            for b in range(a + 1, d):
                out[a, b] = out[b, a] = (variance(a, b) - variance(a, a) - variance(b, b)) / (2 * self.n ** 2)
        return out


def moments(distinct: DataFrame) -> Moments | None:
    """Two passes over the distinct vectors ``x``: sums for the centre, then squares of centred values and of their pair sums."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["x"])
                yield _totals([-1, *range(x.shape[1])], [-1, *range(x.shape[1])], [len(x), *exact(x, len(x)).sum(axis=0)])

    def summed(run) -> dict[tuple[int, int], int]:
        rows = distinct.select("x").mapInArrow(run, TOTALS).groupBy("a", "b").agg(F.sum("total").alias("total")).collect()
        return {(r["a"], r["b"]): int(r["total"]) for r in rows}

    first = summed(add)
    if not first:
        return None
    n = first.pop((-1, -1))
    whole = [first[i, i] for i in range(len(first))]
    centre = np.array([s // n for s in whole], np.int64)

    def square(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                y = exact(matrix(batch["x"]) - centre, batch.num_rows)
                for a in range(y.shape[1]):
                    pair = y[:, a:] + y[:, a:a + 1]
                    pair[:, 0] = y[:, a]
                    yield _totals([a] * pair.shape[1], range(a, y.shape[1]), (pair * pair).sum(axis=0))

    return Moments(n, centre, [s - n * int(c) for s, c in zip(whole, centre)], summed(square))


@dataclass
class Whitening:
    """The principal components of a table's vectors, from the largest variance down."""

    moments: Moments
    components: np.ndarray  # a unit vector per column
    variances: np.ndarray
    explained: list[float]  # share of the total variance
    identity_error: float = 0.0  # largest difference between the whitened vectors' covariance and the identity

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates; 0 on components without variance."""
        m = self.moments
        rest = (x - m.centre) - np.array([s / m.n for s in m.sums])
        scale = np.where(self.variances > 0, self.variances, np.inf)
        return rest @ (self.components / np.sqrt(scale))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distances n x - sum(x); None where one exceeds 64 bits."""
        m, y = self.moments, x - self.moments.centre
        bound = m.n * (float(np.abs(y).max(initial=0)) + 1)
        y = y if y.shape[1] * bound ** 2 < 2 ** 62 else y.astype(object)
        rest = y * m.n - np.array(m.sums, y.dtype)
        return [v if v < 2 ** 63 else None for v in (rest * rest).sum(axis=1).tolist()]


def fit(vectors: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> Whitening | None:
    """The first ``components`` principal components over all distinct vectors; None for a table without usable vectors."""
    distinct = write_table(whole_numbers(vectors.select(column), column).select("x").distinct(),
                           f"{run_dir(vectors.sparkSession, 'whitening')}/distinct_vectors")
    found = moments(distinct)
    if found is None:
        return None
    covariance = found.covariance()
    variances, directions = np.linalg.eigh(covariance)
    order, total = np.argsort(-variances)[:components], float(np.trace(covariance))
    variances = np.where(variances > total * len(variances) * np.finfo(float).eps, variances, 0.0)[order]
    fitted = Whitening(found, directions[:, order], variances, [float(v / total) if total else 0.0 for v in variances])
    fitted.identity_error = _identity_error(distinct, fitted)
    return fitted


def _identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """Measured on the whitened vectors themselves, over the components that have variance."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                w = np.column_stack([fitted.project(matrix(batch["x"])), np.ones(batch.num_rows)])
                a, b = np.indices((w.shape[1],) * 2, np.int32)
                yield pa.record_batch({"a": a.ravel(), "b": b.ravel(), "total": (w.T @ w).ravel()})

    k = len(fitted.variances)
    products = np.zeros((k + 1, k + 1))
    for r in distinct.mapInArrow(multiply, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("total")).collect():
        products[r["a"], r["b"]] = r["total"] / fitted.moments.n
    covariance = products[:k, :k] - np.outer(products[k, :k], products[k, :k])
    return float(np.abs(covariance - np.diag(fitted.variances > 0)).max(initial=0))


def whiten(vectors: DataFrame, fitted: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``key``, ``deviation`` (squared distance from the mean, times n squared) and ``whitened`` of every usable row.

    Rows that repeat a vector are all returned. A deviation beyond 64 bits is null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["x"])
                w = fitted.project(x)
                lists = pa.ListArray.from_arrays(np.arange(len(w) + 1, dtype=np.int32) * w.shape[1], w.ravel())
                yield pa.record_batch({"id": batch["id"], "deviation": pa.array(fitted.deviations(x), pa.int64()), "whitened": lists})

    rows = whole_numbers(vectors.select(F.col(key).cast("long").alias("id"), column), column).select("id", "x")
    return rows.mapInArrow(run, "id long, deviation long, whitened array<double>").withColumnRenamed("id", key)

"""Embedding whitening with a covariance matrix recovered from variances alone.

Vectors are put on an integer grid, so that everything summed over the cluster is
exact and does not depend on how rows are split. Each task adds up the squares of
the centred values of every dimension, and of the centred sum of every two
dimensions. As var(a + b) = var(a) + var(b) + 2 cov(a, b), differences of these
variances give all covariances; the assembled matrix is small and its eigenvectors
are found on the driver. What reaches the driver depends on the number of
dimensions, never on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeforge.llm.store import stored

GRID = 256
LARGEST = float(1 << 55)  # entries from here on leave the range of a long once they are on the grid
HALF = 1 << 64  # sums of squares can have more than 38 digits, so they are added up in two halves
SMALL = 1 << 24  # squares of numbers up to this can be added up in 64 bits, 2**15 at a time


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: the fit list's size and sums, and the components as rows."""

    n: int
    sums: list[int]
    components: np.ndarray
    deviations: np.ndarray  # along each component; 0 for one without variance
    explained: list[float]
    identity_error: float


def grid_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, x)`` with ``x = floor(256 * entry)`` of every usable vector.

    Left out are vectors that are null or empty, hold a null or non-finite entry or
    one of 2**55 or more, or differ in length from most others (of equally frequent
    lengths, the longest counts).
    """
    entry = F.col("v")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        (F.size(entry) > 0) & F.forall(entry, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False))))
    usual = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("v") == (usual["length"] if usual else 0)).select(
        "id", F.transform("v", lambda c: F.floor(c * GRID)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow batch as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _exact(values: np.ndarray) -> np.ndarray:
    """``values`` as they are if their squares can be summed in 64 bits, else as Python's unbounded integers."""
    return values if np.abs(values).max(initial=0) < SMALL else values.astype(object)


def _column_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _exact(_matrix(batch.column(0)))
            yield pa.RecordBatch.from_pydict({
                "at": pa.array(range(x.shape[1]), pa.int32()), "n": pa.array([len(x)] * x.shape[1], pa.int64()),
                "total": pa.array([str(t) for t in x.sum(axis=0)])}) if len(x) else batch.slice(0, 0)

    found = fit.mapInArrow(add, "at int, n long, total string").groupBy("at").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("at").collect()
    return (found[0]["n"] if found else 0), [int(r["total"]) for r in found]


def _pair_squares(fit: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sums of squares, less ``centre``: of dimension ``i`` at ``[i, i]``, of the sum of ``i`` and ``j`` at ``[i, j]``."""
    size = len(centre)

    def square(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(size - i, object) for i in range(size)]
        for batch in batches:
            x = _matrix(batch.column(0))
            wide = max(np.abs(x).max(initial=0), np.abs(centre).max()) >= 1 << 60
            y = x.astype(object) - centre.astype(object) if wide else _exact(2 * (x - centre)) // 2
            for i in range(size):
                pair = y[:, i:] + y[:, i:i + 1]
                pair[:, 0] = y[:, i]
                total[i] += np.square(pair).sum(axis=0).astype(object)
        for i, row in enumerate(total):
            yield pa.RecordBatch.from_pydict({
                "i": pa.array([i] * len(row), pa.int32()), "j": pa.array(range(i, size), pa.int32()),
                "high": pa.array([str(t // HALF) for t in row]), "low": pa.array([str(t % HALF) for t in row])})

    found = fit.mapInArrow(square, "i int, j int, high string, low string").groupBy("i", "j").agg(
        *[F.sum(F.col(half).cast("decimal(38,0)")).alias(half) for half in ("high", "low")])
    squares = np.zeros((size, size), object)
    for i, j, high, low in found.collect():
        squares[i, j] = int(high) * HALF + int(low)
    return squares


def _covariance(squares: np.ndarray, n: int, rest: list[int]) -> np.ndarray:
    """The covariance matrix from :func:`_pair_squares`, whose centred values still sum to ``rest``.

    All differences are taken between whole numbers; each entry is rounded once, at its end.
    """
    size = len(squares)
    # n * n times the variance
    variance = [n * squares[i, i] - rest[i] ** 2 for i in range(size)]
    cov = np.empty((size, size))
    for i in range(size):
        cov[i, i] = variance[i] / n ** 2
        for j in range(i + 1, size):
            of_sum = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            cov[i, j] = cov[j, i] = (of_sum - variance[i] - variance[j]) / (2 * n ** 2)
    return cov


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exactly."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    return n * x - np.array(sums) if largest < 1 << 62 else n * x.astype(object) - np.array(sums, object)


def _project(centred: np.ndarray, n: int, components: np.ndarray, deviations: np.ndarray) -> np.ndarray:
    scale = np.divide(1, deviations, out=np.zeros_like(deviations), where=deviations > 0)
    return (centred / n).astype(float) @ components.T * scale


def fit_whitening(grid: DataFrame, components: int = 4) -> Whitening | None:
    """Fits up to ``components`` components on the distinct vectors of :func:`grid_vectors`; None without any.

    A component without variance, as of equal vectors, has deviation and share 0.
    """
    fit = stored(grid.select("x").distinct())
    n, sums = _column_sums(fit)
    if not n:
        return None
    centre = [s // n for s in sums]
    squares = _pair_squares(fit, np.array(centre))
    cov = _covariance(squares, n, [s - n * c for s, c in zip(sums, centre)])
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1][:components], vectors.T[::-1][:components]
    values = np.where(values > len(cov) * np.finfo(float).eps * max(values[0], 0), values, 0)
    trace = np.trace(cov)
    model = Whitening(n, sums, vectors, np.sqrt(values), [float(v / trace) if trace else 0.0 for v in values], 0.0)
    return Whitening(**{**model.__dict__, "identity_error": _identity_error(fit, model)})


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the whitened fit list's measured covariance is from the identity matrix, at its worst entry."""
    n, sums, components, deviations = model.n, model.sums, model.components, model.deviations
    size = len(components)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            white = _project(_centred(_matrix(batch.column(0)), n, sums), n, components, deviations)
            total += white.T @ white
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(size * size), pa.int32()), "total": total.ravel()})

    cov = np.zeros(size * size)
    for at, total in fit.mapInArrow(multiply, "at int, total double").groupBy("at").agg(F.sum("total")).collect():
        cov[at] = total / n
    return float(np.abs(cov.reshape(size, size) - np.diag(deviations > 0)).max())


def whiten(grid: DataFrame, model: Whitening) -> DataFrame:
    """``(id, deviation, whitened)`` for every row of :func:`grid_vectors`.

    ``whitened`` holds the vector's coordinates along the model's components, each
    with variance 1 over the fit list (0 along a component without variance).
    ``deviation`` is the sum over dimensions of ``(n * x - sum) ** 2``, null if it
    does not fit into a long.
    """
    n, sums, components, deviations = model.n, model.sums, model.components, model.deviations

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _centred(_matrix(batch.column(1)), n, sums)
            near = len(sums) * int(np.abs(centred).max(initial=0)) ** 2 < 1 << 63
            deviation = np.square(centred if near else centred.astype(object)).sum(axis=1).tolist()
            white = _project(centred, n, components, deviations)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64()),
                pa.array(list(white), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    return grid.mapInArrow(apply, f"id {grid.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>")


def explained_components(whitened: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per vector and component of :func:`whiten`, with what the model says of the component."""
    shares: Column = F.array(*[F.lit(s) for s in model.explained]) if model else F.array().cast("array<double>")
    return whitened.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def whitened_components(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` for every usable vector.

    Rows with a null or repeated id stay; equal vectors count once in the fit. An
    input without usable vectors gives an empty result. Other columns are ignored.
    """
    grid = grid_vectors(vectors, id_col=id_col, vector_col=vector_col)
    model = fit_whitening(grid, components)
    if model is None:
        empty = grid.select("id", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
        return explained_components(empty.where(F.lit(False)), None)
    return explained_components(whiten(grid, model), model)

"""Whitening of embedding vectors with an exactly summed covariance matrix.

Entries become whole numbers, so sums of squares are exact in any order and
the result does not depend on how the rows are spread. The covariance comes
from variances alone: the variance of the sum of two dimensions, less the
variance of each, is twice their covariance. Only these sums, whose number
depends on the dimensions and not on the rows, reach the driver, which finds
the principal components.

Rows whose vector is null, empty or holds a null, infinite or undefined entry
are left out, and so are vectors that have another length than most. Repeated
rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.session import ship_package
from reviewlab.sources.tables import read_table

STEPS_PER_UNIT = 1024
SHIFT = 100_000
LARGEST = 2.0**53
CHUNK_ENTRIES = 1_000_000
COMPONENTS = 8


@dataclass
class Whitening:
    """What whitening needs to know about the fitted vectors.

    ``centre`` is the mean rounded down and ``rest`` the sum of what each
    dimension exceeds it by, so the mean is exactly ``centre + rest / n``.
    ``components`` has one unit column for each of the falling ``variances``.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable_vectors(df: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose vector has entries, all of them finite numbers."""
    vector = F.col(column).cast("array<double>")
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return df.withColumn(column, vector).where(F.coalesce((F.size(vector) > 0) & finite, F.lit(False)))


def _grids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches with the whole numbers of their vectors, the last column, one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = len(batch.column(batch.num_columns - 1)[0])
        step = max(1, CHUNK_ENTRIES // length)
        for row in range(0, batch.num_rows, step):
            part = batch.slice(row, step)
            entries = part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
            yield part, np.clip(np.floor(STEPS_PER_UNIT * entries), -LARGEST, LARGEST).astype(np.int64) + SHIFT


def _wide(values: np.ndarray, factor: int = 1) -> np.ndarray:
    """``values`` in a type that holds the sum of their squares, each first multiplied by ``factor``, exactly."""
    largest = int(np.abs(values).max(initial=0)) * factor
    return values if largest**2 * max(values.size, 1) < 2**63 else values.astype(object)


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, totals = 0, 0
    for _, grid in _grids(batches):
        n += len(grid)
        totals = totals + _wide(grid).sum(axis=0).astype(object)
    if n:
        sums = pa.array([Decimal(int(s)) for s in totals], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), sums, pa.array(np.full(len(totals), n))], ["i", "total", "n"])


def _square_batches(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of squares of every dimension and of every sum of two dimensions, measured from the centre."""
    dims = len(centre)
    own, pairs, seen = np.zeros(dims, object), [np.zeros(dims - i - 1, object) for i in range(dims)], False
    for _, grid in _grids(batches):
        seen = True
        grid = _wide(grid - centre, 2)
        own += (grid * grid).sum(axis=0)
        for i in range(dims - 1):
            both = grid[:, i + 1 :] + grid[:, i : i + 1]
            pairs[i] += (both * both).sum(axis=0)
    if seen:
        first, second = np.triu_indices(dims, 1)
        i, j = np.append(np.arange(dims), first), np.append(np.arange(dims), second)
        squares = pa.array([Decimal(int(s)) for s in np.concatenate([own, *pairs])], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), squares], ["i", "j", "squares"])


def covariance(n: int, rest: np.ndarray, squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix, rounded once per entry.

    ``squares[i, i]`` sums the squares of dimension i and ``squares[i, j]``
    those of the sum of two dimensions, all measured from a centre that the
    dimensions exceed by ``rest`` in total.
    """
    dims = len(rest)
    spread = {(i, j): n * s - (int(rest[i]) + (int(rest[j]) if i != j else 0)) ** 2 for (i, j), s in squares.items()}
    out = np.zeros((dims, dims))
    for i in range(dims):
        out[i, i] = spread[i, i] / n**2
        for j in range(i + 1, dims):
            out[i, j] = out[j, i] = (spread[i, j] - spread[i, i] - spread[j, j]) / (2 * n**2)
    return out


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all rows of ``vectors``, which :func:`usable_vectors` gave; None without any.

    Vectors must have one length. Directions in which the vectors do not
    differ get no component.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(column)
    sums = rows.mapInArrow(_sum_batches, "i bigint, total decimal(38,0), n bigint")
    found = sums.groupBy("i").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("i").collect()
    if not found:
        return None
    n = found[0]["n"]
    centre = np.array([int(r["total"]) // n for r in found], np.int64)
    rest = np.array([int(r["total"]) % n for r in found], np.int64)
    squares = rows.mapInArrow(lambda batches: _square_batches(batches, centre), "i bigint, j bigint, squares decimal(38,0)")
    totals = squares.groupBy("i", "j").agg(F.sum("squares").alias("squares")).collect()
    matrix = covariance(n, rest, {(r["i"], r["j"]): int(r["squares"]) for r in totals})
    variances, directions = np.linalg.eigh(matrix)
    kept = [k for k in np.argsort(-variances)[:components] if variances[k] > 1e-12 * np.trace(matrix)]
    return Whitening(n, centre, rest, directions[:, kept], variances[kept], float(np.trace(matrix)))


def _project(grid: np.ndarray, model: Whitening) -> np.ndarray:
    return ((grid - model.centre) - model.rest / model.n) @ model.components / np.sqrt(model.variances)


def _deviations(grid: np.ndarray, model: Whitening) -> list[int | None]:
    """The sum of (n x - S)^2 of each row; None where it exceeds a 64-bit integer."""
    grid = grid - model.centre
    if (int(np.abs(grid).max(initial=0)) + 1) ** 2 * model.n**2 * grid.shape[1] >= 2**63:
        grid = grid.astype(object)
    found = ((grid * model.n - model.rest) ** 2).sum(axis=1).tolist()
    return [d if d < 2**63 else None for d in found]


def _whiten_batches(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    k = len(model.variances)
    for part, grid in _grids(batches):
        at = np.repeat(np.arange(len(grid)), k)
        yield pa.RecordBatch.from_arrays(
            [
                *(c.take(pa.array(at)) for c in part.columns[:-1]),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(grid))),
                pa.array(_deviations(grid, model), pa.int64()).take(pa.array(at)),
                pa.array(_project(grid, model).ravel()),
                pa.array(np.tile(model.variances / model.total_variance, len(grid))),
            ],
            [*part.schema.names[:-1], "component", "deviation", "whitened", "explained"],
        )


def _moment_batches(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    k = len(model.variances)
    moments = np.zeros((k + 1, k + 1))
    for _, grid in _grids(batches):
        values = np.column_stack([np.ones(len(grid)), _project(grid, model)])
        moments += values.T @ values
    i, j = np.indices(moments.shape)
    yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(moments.ravel())], ["i", "j", "total"])


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, measured on all of them."""
    sums = vectors.select(column).mapInArrow(lambda batches: _moment_batches(batches, model), "i bigint, j bigint, total double")
    moments = np.zeros((len(model.variances) + 1,) * 2)
    for i, j, total in sums.groupBy("i", "j").agg(F.sum("total")).collect():
        moments[i, j] = total
    mean = moments[0, 1:] / moments[0, 0]
    return float(np.abs(moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean) - np.eye(len(mean))).max(initial=0))


def whiten(vectors: DataFrame, column: str, model: Whitening, keep: list[str]) -> DataFrame:
    """One row per vector and component: ``keep``, component (from 1), deviation, whitened and explained.

    ``whitened`` has mean 0 and variance 1 over the fitted vectors and is
    uncorrelated between components. ``deviation`` tells how far the whole
    vector is from the mean, as a whole number; it is null beyond 64 bits.
    """
    rows = vectors.select(*keep, column)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    work: Callable = lambda batches: _whiten_batches(batches, model)
    return rows.mapInArrow(work, f"{types}, component int, deviation bigint, whitened double, explained double")


def whitened_embeddings_job(spark: SparkSession, base: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    vectors = usable_vectors(read_table(spark, base, "embeddings", ["vec_id", "embedding"]), "embedding")
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is not None:
        vectors = vectors.where(F.size("embedding") == lengths["length"])
    model = fit_whitening(vectors, "embedding")
    if model is None:
        columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    error = identity_error(vectors, "embedding", model)
    return whiten(vectors, "embedding", model, ["vec_id"]).select(
        "vec_id", "component", F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"),
    )

"""Whitening of embeddings, with covariances from squares alone (polarisation).

For two centred dimensions a and b, the variance of a + b is that of a, plus that of b, plus
twice their covariance. So one aggregation of squares, over every dimension and every sum of
two dimensions, gives the whole covariance matrix. Entries are whole numbers, centred before
they are squared, and all sums are exact. The matrix is as small as the square of the
dimension; its eigenvectors are computed once and sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.workspace import Workspace

SCALE, SHIFT = 64, 1_000_000
_LIMB = 1 << 40  # exact sums travel as two longs, high * _LIMB + low
_SAFE = 1 << 62


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimension)


def _exact_sums(values: np.ndarray) -> list[int]:
    """The exact sum of every column of a matrix of whole numbers."""
    if values.dtype != object and len(values) * max(int(values.max(initial=0)), -int(values.min(initial=0))) >= _SAFE:
        values = values.astype(object)
    return [int(x) for x in values.sum(axis=0)]


def _totals(rows: DataFrame, partial) -> list[int]:
    """Exact sums over all rows of what ``partial`` gives for each batch: a list of whole numbers.

    Every task adds up its own batches first, so few rows are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = partial(batch.column(0))
                total = found if total is None else [a + b for a, b in zip(total, found)]
        limbs = [divmod(value, _LIMB) for value in total or []]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(limbs)), pa.int64()), *(pa.array([x[i] for x in limbs], pa.int64()) for i in (0, 1))],
                                         ["place", "high", "low"])

    found = (rows.mapInArrow(run, "place long, high long, low long").groupBy("place")
             .agg(F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("place").collect())
    return [r.high * _LIMB + r.low for r in found]


def polarised_squares(centred: np.ndarray) -> list[int]:
    """Sums of squares of every column, then of every sum of two columns a < b."""
    if centred.dtype != object and len(centred) * (2 * int(np.abs(centred).max(initial=0))) ** 2 >= _SAFE:
        centred = centred.astype(object)
    sums = [int(x) for x in (centred * centred).sum(axis=0)]
    for a in range(centred.shape[1] - 1):
        both = centred[:, a + 1:] + centred[:, a:a + 1]
        sums += [int(x) for x in (both * both).sum(axis=0)]
    return sums


def covariance(squares: list[int], offsets: list[Fraction], n: int) -> np.ndarray:
    """The covariance matrix from the sums of ``polarised_squares`` over ``n`` rows.

    Rows were centred on whole numbers; ``offsets`` are the means that were left.
    """
    d = len(offsets)
    variance = [Fraction(s, n) - o * o for s, o in zip(squares, offsets)]
    matrix = np.diag([float(v) for v in variance])
    rest = iter(squares[d:])
    for a in range(d):
        for b in range(a + 1, d):
            both = Fraction(next(rest), n) - (offsets[a] + offsets[b]) ** 2
            matrix[a, b] = matrix[b, a] = float((both - variance[a] - variance[b]) / 2)
    return matrix


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for ``embeddings`` (vec_id, embedding).

    An entry c becomes the whole number x = floor(64 * c) + 1000000. Means and covariances are
    those of the n distinct vectors x. Component k is the unit eigenvector with the k-th largest
    eigenvalue e; ``whitened`` is the centred x along it divided by sqrt(e), ``explained`` the
    share of e in the total variance. ``deviation`` is the sum of (n * x - sum of x) ** 2
    over the dimensions, null if it does not fit a long. ``identity_error`` is the largest
    difference between the covariance of the whitened distinct vectors and the identity.

    Rows are left out if their vector is null, empty, of another length than most, or holds
    entries that are null, not finite or beyond 2 ** 50. Rows that repeat a vec_id or have none are kept. Components
    without variance are left out, so fewer than two distinct vectors give an empty result,
    as does an empty table.
    """
    spark = embeddings.sparkSession
    work = Workspace(spark, "whitening")
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0 ** 50))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    rows = embeddings.where(usable & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))
    common = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if common is None:
        return spark.createDataFrame([], schema)
    d = common.d
    rows = rows.where(F.size("x") == d)
    fit = work.save(rows.select("x").distinct(), "distinct")
    n, *sums = _totals(fit, lambda x: [len(x), *_exact_sums(_matrix(x, d))])
    centre = np.array([round(Fraction(s, n)) for s in sums])
    squares = _totals(fit, lambda x: polarised_squares(_matrix(x, d) - centre))
    matrix = covariance(squares, [Fraction(s, n) - int(c) for s, c in zip(sums, centre)], n)
    values, vectors = np.linalg.eigh(matrix)
    largest = [k for k in np.argsort(-values)[:components] if values[k] > 1e-10 * values.max()]
    axes = vectors[:, largest] / np.sqrt(values[largest])
    explained = values[largest] / np.trace(matrix)
    if not largest:
        return spark.createDataFrame([], schema)

    left = np.array([n * int(c) - s for s, c in zip(sums, centre)])  # n times what centring on whole numbers left over

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((x - centre) + left / n) @ axes

    def deviations(x: np.ndarray) -> pa.Array:
        y = x - centre
        if d * (n * (int(np.abs(y).max(initial=0)) + 1)) ** 2 >= _SAFE:
            y = y.astype(object)
        total = ((y * n + left) ** 2).sum(axis=1)
        return pa.array([s if s < 1 << 63 else None for s in total.tolist()], pa.int64())

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(largest), len(largest)))
        for batch in batches:
            w = whitened(_matrix(batch.column(0), d))
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["place", "total"])

    found = fit.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    error = float(np.abs(np.array([r.total for r in found]).reshape(len(largest), -1) / n - np.eye(len(largest))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(largest)
        for batch in batches:
            x = _matrix(batch.column(1), d)
            row = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), n)), deviations(x).take(pa.array(row)),
                 pa.array(whitened(x).reshape(-1)), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(row), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)

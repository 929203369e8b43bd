"""Whitening of embeddings: uncorrelated components of unit variance.

Every task reduces its centred vectors, block by block, to one triangular matrix
by QR, and a few tasks reduce those matrices to one. Its singular values and right
singular vectors are the spread and the directions of all vectors, found without
squaring them into a covariance matrix first.

Vectors are arrays of whole numbers, so sums over any number of them are exact.
Only the sums and the triangular matrix, whose size depends on the vectors' length
alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propwise.llm.singular import bidiagonal, right_vectors, squared_singular_values

#: Tasks that reduce the triangular matrices of all others before the last one does.
MERGERS = 16
_LONG = 2.0**63


class Whitening(NamedTuple):
    """``count`` vectors, their exact ``sums`` per dimension, unscaled ``directions`` as columns, and shares of the variance."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _triangle(vectors: DataFrame, column: str, prepared: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """R of the QR factorisation of all rows ``prepared(vectors)``."""
    def reduced(batches: Iterator[pa.RecordBatch], rows: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in batches:
            if batch.num_rows:
                block = rows(batch)
                r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
        if r is not None:
            yield pa.record_batch([pa.array([r.astype("<f8").tobytes()], pa.binary()), pa.array([r.shape[1]], pa.int32())], ["r", "width"])

    def stacked(batch: pa.RecordBatch) -> np.ndarray:
        return np.vstack([np.frombuffer(r, "<f8").reshape(-1, w) for r, w in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True)])
    triangles = vectors.select(column).mapInArrow(lambda b: reduced(b, lambda x: prepared(_matrix(x[0]))), "r binary, width int")
    for tasks in (MERGERS, 1):
        triangles = triangles.repartition(tasks).mapInArrow(lambda b: reduced(b, stacked), "r binary, width int")
    row = triangles.first()
    return np.frombuffer(row["r"], "<f8").reshape(-1, row["width"])


def _centred(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count`` times each vector's distance from the mean, exactly."""
    middle = sums // count
    return count * (x - middle) - (sums - count * middle)


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Directions of the ``components`` greatest variances, scaled to unit variance; None without vectors.

    All vectors have the same length. Directions without variance beyond
    rounding can't be scaled and are left out, so there may be fewer.
    """
    sums = (vectors.select(F.posexplode(column).alias("at", "x")).groupBy("at")
            .agg(F.sum("x").alias("sum"), F.count("x").alias("count")).orderBy("at").collect())
    if not sums:
        return None
    count, totals = sums[0]["count"], np.array([r["sum"] for r in sums], np.int64)
    r = _triangle(vectors, column, lambda x: _centred(x, count, totals) / count)
    square = np.zeros((len(totals), len(totals)))
    square[:len(r)] = r
    diagonal, above, v = bidiagonal(square)
    values = squared_singular_values(diagonal, above)
    least = (8 * len(totals) * np.finfo(float).eps) ** 2 * values[0]
    kept = values[:components][values[:components] > least]
    directions = v @ right_vectors(diagonal, above, kept) * np.sqrt(count / kept)
    return Whitening(count, totals, directions, kept / values.sum())


def whitened(column: Column, model: Whitening) -> Column:
    """Struct of the vector's components, and its squared distance from the mean times the squared count.

    That distance is exact; it is null where it exceeds a long.
    """
    @F.arrow_udf("struct<whitened: array<double>, deviation: long>")
    def apply(vectors: pa.Array) -> pa.Array:
        away = _centred(_matrix(vectors), model.count, model.sums)
        fits = (away.astype(float) ** 2).sum(axis=1) < _LONG * (1 - 1e-9)
        values = away / model.count @ model.directions
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, values.ravel()), pa.array((away * away).sum(axis=1), mask=~fits)], ["whitened", "deviation"])
    return apply(column)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """Greatest entry by which the components' covariance over ``vectors`` differs from the identity.

    The leading column of ones takes the components' mean out of the other columns.
    """
    def components(x: np.ndarray) -> np.ndarray:
        return np.hstack([np.ones((len(x), 1)), _centred(x, model.count, model.sums) / model.count @ model.directions])
    r = _triangle(vectors, column, components)[1:, 1:]
    return float(np.abs(r.T @ r / model.count - np.eye(r.shape[1])).max(initial=0.0))

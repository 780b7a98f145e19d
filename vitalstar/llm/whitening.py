"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are taken as whole numbers, ``floor(64 * entry) + 1000000``, so that their sums
and their scatter are exact and don't depend on how rows are divided over tasks. The
components come from the scatter by exact arithmetic (see ``spectrum``). Only sums of the
size of the scatter ever leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.llm.spectrum import principal_components

COMPONENTS = 32
SCALE = 64
#: Whitening doesn't depend on an offset, so sums are taken without it.
OFFSET = 1_000_000
#: Vectors handled at once.
ROWS = 4096

RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, values)`` of all valid vectors of a list column, one pair for each length.

    ``values`` are whole numbers without the offset. A vector with a null or non-finite entry isn't valid.
    """
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null entries become nan
    start = np.concatenate(([0], np.cumsum(lengths)))
    bad = np.concatenate(([0], np.cumsum(~np.isfinite(flat))))
    valid = (lengths > 0) & (bad[start[1:]] == bad[start[:-1]])
    for d in np.unique(lengths[valid]):
        rows = np.flatnonzero(valid & (lengths == d))
        for part in np.split(rows, range(ROWS, len(rows), ROWS)):
            yield part, np.floor(SCALE * flat[start[part][:, None] + np.arange(d)])


def exact_product(values: np.ndarray) -> np.ndarray:
    """``values.T @ values`` of whole numbers held as doubles, as exact integers of any size."""
    peak = float(np.abs(values).max(initial=0))
    if peak * peak * len(values) < 2**53:
        return (values.T @ values).astype(np.int64).astype(object)
    whole = np.array([[int(x) for x in row] for row in values], dtype=object)
    return whole.T @ whole


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's exact sums ``(d, at, total)`` by vector length: products of entries, then their sums and the number of vectors."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, values in whole_vectors(batch.column(0)):
            extended = np.column_stack([values, np.ones(len(values))])
            d = values.shape[1]
            totals[d] = totals.get(d, 0) + exact_product(extended)[np.triu_indices(d + 1)]
    for d, total in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), d), pa.int32()), pa.array(np.arange(len(total)), pa.int32()),
                                          pa.array([Decimal(x) for x in total], pa.decimal128(38, 0))], ["d", "at", "total"])


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """``(n, sums, products)`` of the valid vectors of a one-column table, exact and without the offset.

    Of vectors of different lengths, the most frequent length counts, of equally frequent ones the greatest.
    """
    summed = (vectors.mapInArrow(_moments, "d int, at int, total decimal(38,0)")
              .groupBy("d", "at").agg(F.sum("total").alias("total")).persist())
    try:
        last = F.col("at") == (F.col("d") + 1) * (F.col("d") + 2) / 2 - 1
        best = summed.where(last).orderBy(F.desc("total"), F.desc("d")).first()
        if best is None:
            return 0, np.zeros(0, dtype=object), np.zeros((0, 0), dtype=object)
        rows = summed.where(F.col("d") == best.d).select("at", "total").collect()
    finally:
        summed.unpersist()
    d = best.d
    found = np.zeros((d + 1, d + 1), dtype=object)
    upper = np.triu_indices(d + 1)
    for r in rows:
        i, j = upper[0][r.at], upper[1][r.at]
        found[i, j] = found[j, i] = int(r.total)
    return int(found[d, d]), found[d, :d], found[:d, :d]


class Whitener:
    """A fitted whitening: the mean, the components and their variances."""

    def __init__(self, vectors: DataFrame, most: int = COMPONENTS):
        self.n, self.sums, products = scatter(vectors)
        matrix = self.n * products - np.outer(self.sums, self.sums)
        self.components, variances = principal_components(vectors.sparkSession, matrix, most)
        trace = int(matrix.trace()) if self.n else 0
        self.explained = np.array([float(v / trace) for v in variances])
        deviations = np.sqrt([float(v / self.n**2) for v in variances])
        self._projection = (self.components / deviations[:, None]).T if len(deviations) else np.zeros((len(self.sums), 0))
        self._mean = np.array([float(s / self.n) for s in self.sums])

    def whiten(self, values: np.ndarray) -> np.ndarray:
        return (values - self._mean) @ self._projection

    def squared_distances(self, values: np.ndarray) -> list[Decimal]:
        """Squared distance of each vector from the mean, times ``n**2``, exactly."""
        peak = float(np.abs(values).max(initial=0)) * self.n + max(map(abs, self.sums))
        kind = np.int64 if peak * peak * len(self.sums) < 2**62 else object
        whole = values.astype(np.int64).astype(kind)
        difference = self.n * whole - self.sums.astype(kind)
        return [Decimal(int(x)) for x in (difference * difference).sum(axis=1)]


def _covariance(model: Whitener, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for _, values in whole_vectors(batch.column(0)):
            if values.shape[1] == len(model.sums):
                white = np.column_stack([model.whiten(values), np.ones(len(values))])
                total = total + white.T @ white
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["at", "total"])


def identity_error(vectors: DataFrame, model: Whitener) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    k = len(model.explained)
    rows = vectors.mapInArrow(partial(_covariance, model), "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((k + 1) ** 2)
    for r in rows:
        total[r.at] = r.total
    total = total.reshape(k + 1, k + 1) / model.n
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max())


def _rows(model: Whitener, error: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    k = len(model.explained)
    for batch in batches:
        for rows, values in whole_vectors(batch.column(1)):
            if values.shape[1] != len(model.sums):
                continue
            each = np.repeat(np.arange(len(rows)), k)
            ids = batch.column(0).take(pa.array(rows)).take(pa.array(each))
            distances = pa.array(model.squared_distances(values), pa.decimal128(38, 0)).take(pa.array(each))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.tile(np.arange(1, k + 1), len(rows)), pa.int32()), pa.array(np.full(len(each), model.n), pa.int64()), distances,
                 pa.array(model.whiten(values).ravel()), pa.array(np.tile(model.explained, len(rows))), pa.array(np.full(len(each), error))],
                names=[batch.schema.names[0], "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: ``<id>, component, n, deviation, whitened, explained, identity_error``.

    The fit is over all ``n`` valid vectors. ``deviation`` is ``n**2`` times the squared
    distance from the mean, ``explained`` the component's share of all variance, and
    ``identity_error`` how far the covariance of all whitened vectors is from the identity.

    Null and empty vectors and those with a null or non-finite entry are left out, and so are
    vectors of another length than most have. Repeated rows count each time. A component
    without variance can't be whitened and has no rows; equal vectors alone, a single vector
    or an empty table therefore give no rows. Other columns are ignored. Entries must be
    below 2**44 in size.
    """
    vectors = table.select(F.col(vector).alias("vector"))
    model = Whitener(vectors, most)
    given = table.select(F.col(id_column), F.col(vector).alias("vector"))
    schema = f"`{id_column}` {given.schema[0].dataType.simpleString()}, {RESULT}"
    if not len(model.explained):
        return table.sparkSession.createDataFrame([], schema)
    return given.mapInArrow(partial(_rows, model, identity_error(vectors, model)), schema)

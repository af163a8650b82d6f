"""Embeddings projected on the principal components of their covariance, each with unit variance.

Spark adds up the covariance of all distinct vectors. Its eigenvectors are found in single precision and then
corrected by the iteration of Ogita and Aishima: a few products of small matrices in extended precision, each
of which about doubles the number of right digits. Eigenvalues too close to be told apart by such a step are
separated by solving the small problem of their own subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.llm.tables import cut, lists_of
from slopefit.shipping import ship_package

RESULT = "vec_id {id}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def refined_eigenvectors(matrix: np.ndarray, most: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns, both right to double precision."""
    size = float(np.abs(matrix).max(initial=0.0)) or 1.0
    exact = matrix.astype(np.longdouble) / size
    vectors = np.linalg.eigh((matrix / size).astype(np.float32))[1].astype(np.longdouble)
    norm = np.sqrt((exact**2).sum())
    for _ in range(most):
        loss = np.eye(len(exact)) - vectors.T @ vectors
        loss = (loss + loss.T) / 2
        inner = vectors.T @ exact @ vectors
        values = np.diag(inner) / (1 - np.diag(loss))
        off = inner - np.diag(values)
        # eigenvalues that agree to double precision can't be told apart in a matrix of doubles
        slack = max(2 * (np.sqrt((off**2).sum()) + norm * np.sqrt((loss**2).sum())), 4 * np.finfo(np.float64).eps)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > slack
        # half of the loss restores unit length and right angles; the rest only turns the vectors
        turn = inner + inner.T + (values[None, :] + values[:, None]) * loss
        step = loss / 2 + np.where(apart, turn / np.where(apart, 2 * gaps, 1), 0)
        vectors = vectors + vectors @ step
        order = np.argsort(-values)
        vectors, values = vectors[:, order], values[order]
        for cluster in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > slack) + 1):
            if len(cluster) > 1:
                own = vectors[:, cluster]
                # without the eigenvalue they nearly share, the differences fill the whole precision
                rest = own.T @ (exact @ own - own * values[cluster].mean())
                scale = np.abs(rest).max() or 1
                vectors[:, cluster] = own @ np.linalg.eigh(-(rest / scale).astype(np.float64))[1]
        if max(np.abs(loss).max(), np.abs(off).max()) < 1e-15:
            break
    vectors /= np.sqrt((vectors**2).sum(axis=0))
    values = ((exact @ vectors) * vectors).sum(axis=0) * size
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64), vectors[:, order].astype(np.float64)


def _total(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all vectors of ``part``, which maps some of them (as rows) to one small matrix. Tasks add up theirs, Spark the tasks'."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(lists_of(batch.column("x"))[0].reshape(batch.num_rows, -1))
        if np.ndim(total):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "value"])

    cells = fit.mapInArrow(add, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    return cells.pivot(index="i", columns="j", values="value").to_numpy()


def _deviations(x: np.ndarray, sums: np.ndarray, n: int) -> list[Decimal]:
    """Sum of ``(n * x - sums)**2`` over each row, exact at any size."""
    widest = int(np.abs(x).max(initial=0))
    if x.shape[1] * widest * max(widest, int(np.abs(sums).max(initial=0))) >= 1 << 62:
        x, sums = x.astype(object), sums.astype(object)
    own, mixed = (x * x).sum(axis=1), (x * sums).sum(axis=1)
    rest = sum(int(s) ** 2 for s in sums)
    return [Decimal(n * n * int(a) - 2 * n * int(b) + rest) for a, b in zip(own, mixed)]


def whitened_vectors(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Each vector's position on the first principal components, in units of their standard deviation.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of numbers; other columns are ignored. Elements are first rounded down to
    whole ``steps`` of one. Left out are vectors that are null or hold a null or non-finite element, and those whose length isn't
    the most common one (of equally common ones, the longest). Rows that repeat an id count each, equal vectors once.

    Returns for each vector and component, numbered from 1 by falling variance: ``vec_id, component, n`` (distinct vectors),
    ``deviation`` (sum of ``(n * x - sum of all x)**2`` over the elements x, exact), ``whitened``, ``explained`` (the component's share
    of the variance) and ``identity_error``, the largest entry by which the covariance of all ``whitened`` differs from the identity.
    Where the vectors don't vary along a component, ``whitened`` is null. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    vector = F.col("embedding")

    def usable(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))

    rows = vectors.where(vector.isNotNull() & F.forall(vector, usable))
    rows = rows.select("vec_id", F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long")).alias("x")).where(F.size("x") > 0)
    common = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    result = RESULT.format(id=vectors.schema["vec_id"].dataType.simpleString())
    if common is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("x") == common["length"])
    fit = cut(rows.select("x").distinct(), "distinct_vectors")
    n = fit.count()
    sums = _total(fit, lambda x: x.sum(axis=0, keepdims=True), "long")[0]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _total(fit, products) / n
    values, axes = refined_eigenvectors((covariance + covariance.T) / 2)
    shares = (values / values.sum() if values.sum() > 0 else np.zeros_like(values))[:components]
    varied = int((shares > len(values) * np.finfo(np.float64).eps).sum())
    axes = axes[:, :components] * np.where(np.abs(axes).max(axis=0) == axes.max(axis=0), 1.0, -1.0)[:components]
    axes = axes[:, :varied] / np.sqrt(values[:varied])

    def spread(x: np.ndarray) -> np.ndarray:
        placed = (x - mean) @ axes  # centred already, as x is
        return placed.T @ placed

    error = float(np.abs(_total(fit, spread) / n - np.eye(varied)).max()) if varied else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = lists_of(batch.column("x"))[0].reshape(batch.num_rows, -1)
            each = len(shares)
            placed = np.full((len(x), each), np.nan)
            placed[:, :varied] = (x - mean) @ axes
            row = np.repeat(np.arange(len(x)), each)
            deviation = pa.array(_deviations(x, sums, n), pa.decimal128(38, 0)).take(pa.array(row))
            columns = [
                batch.column("vec_id").take(pa.array(row)),
                pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(x))),
                pa.repeat(pa.scalar(n, pa.int64()), len(row)),
                deviation,
                pa.array(placed.ravel(), from_pandas=True),
                pa.array(np.tile(shares, len(x))),
                pa.repeat(pa.scalar(error, pa.float64()), len(row)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(place, result)

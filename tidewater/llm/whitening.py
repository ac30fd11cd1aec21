"""Whiten integer vectors along their principal components.

Spark adds up the exact sums and then the covariance, a matrix no larger than
the vectors are long; :mod:`tidewater.llm.eigen` takes its largest components by
contour integration; every vector is then projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.eigen import largest

#: Components with a smaller share of the variance are rounding noise and are left out.
LEAST_SHARE = 1e-12
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and their exact sum per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.int64(0)
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + _rows(batch).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict({"place": np.arange(-1, len(total)), "x": np.r_[n, total]})

    found = vectors.mapInArrow(add, "place long, x long").groupBy("place").agg(F.sum("x").alias("x")).sort("place").collect()
    values = np.array([row.x for row in found], np.int64)
    return (int(values[0]), values[1:]) if len(values) else (0, values)


def _covariance(vectors: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of what ``centred`` makes of the vectors, with divisor ``n``.

    Each task adds up one matrix; the tasks' matrices meet row by row.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = centred(_rows(batch))
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "x": list(total)})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, x in zip(batch["place"], batch["x"]):
                totals[place] = totals.get(place, 0.0) + x
        if totals:
            yield pd.DataFrame({"place": list(totals), "x": list(totals.values())})

    schema = "place long, x array<double>"
    found = vectors.mapInArrow(multiply, schema).repartition("place").mapInPandas(add, schema).sort("place").collect()
    return np.array([row.x for row in found]) / n


def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Every vector's place along the ``k`` largest principal components, scaled to variance one.

    ``vectors`` has ``vec_id`` and the integer array ``v``.  Returns a row per
    vector and component, numbered from 1 by falling variance: ``n`` vectors
    were fitted, ``deviation`` is the exact sum over the dimensions of
    ``(n * v - sum) ** 2`` (NULL where no long holds it), ``explained`` the
    component's share of all variance, and ``identity_error`` the largest entry
    by which the covariance of ``whitened`` differs from the identity.

    Only vectors of one length can be compared: where lengths differ, those of
    the most frequent length (the longer of equals) take part.  Repeated
    vectors count and return as often as they occur.  Components without
    variance have no rows, so vectors that are all equal give none.
    """
    spark = vectors.sparkSession
    lengths = vectors.where(F.size("v") > 0).groupBy(F.size("v").alias("length")).count()
    usual = lengths.sort(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    vectors = vectors.where(F.size("v") == usual["length"]).select("vec_id", "v")
    n, total = _sums(vectors)
    matrix = _covariance(vectors, n, lambda x: (n * x - total) / n)
    variance, axes = largest(matrix, k)
    used = variance > LEAST_SHARE * np.trace(matrix)
    axes, share = axes[:, used] / np.sqrt(variance[used]), variance[used] / np.trace(matrix) if used.any() else variance[used]
    if not len(share):
        return spark.createDataFrame([], RESULT)
    error = float(np.abs(_covariance(vectors, n, lambda x: (n * x - total) / n @ axes) - np.eye(len(share))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart, components = n * _rows(batch) - total, len(share)
            # Whole numbers wrap around on the way, but a sum that fits into a long comes out right.
            deviation, size = (apart ** 2).sum(axis=1), (apart.astype(float) ** 2).sum(axis=1)
            rows = batch.num_rows * components
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(batch.num_rows), components))),
                "component": np.tile(np.arange(1, components + 1, dtype=np.int32), batch.num_rows),
                "n": np.full(rows, n), "deviation": pa.array(np.repeat(deviation, components),
                                                             mask=np.repeat(size >= 2.0 ** 63, components)),
                "whitened": (apart / n @ axes).ravel(), "explained": np.tile(share, batch.num_rows),
                "identity_error": np.full(rows, error)})

    return vectors.mapInArrow(project, RESULT)

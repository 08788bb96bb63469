"""Whitening of embeddings from an exact scatter matrix of bit-sliced integers.

Entries become integers.  A task packs each dimension's bit planes across the rows of
a batch into 64-bit words; the cross-product of two dimensions is then the
weighted sum of the bits that their planes share::

    sum of x * y = sum over planes a, b of 2**(a + b) * popcount(x_a AND y_b)

A constant plane of ones goes along as one more dimension, so the same sums also give
every dimension's total and the number of rows.  All sums are integers, so their order
changes nothing, and the scatter matrix is centred before it becomes floating-point.
One short table of sums per task reaches the driver, whatever the number of rows.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.steps import write_step
from tickstream.session import work_dir

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
#: Entries at or beyond this magnitude count as non-finite; sums then fit 38 decimal digits for up to 10**12 rows.
LARGEST = float(1 << 28)
#: Eigenvalues below this part of the trace are rounding noise of a dimension without variance.
LEAST_PART = 1e-13
_SUMS = "dims int, i int, j int, total decimal(38,0)"


def whole_numbers(vector: Column, scale: int = SCALE, shift: int = SHIFT) -> Column:
    """``floor(scale * c) + shift`` of each entry as long; null if the vector or an entry is null, not finite or too large."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    good = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(good & (F.size(vector) > 0), F.transform(entries, lambda c: F.floor(c * scale).cast("long") + shift))


def _matrix(column: pa.ListArray, dims: np.ndarray, d: int) -> np.ndarray:
    """The vectors with ``d`` entries as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    first = np.concatenate(([0], np.cumsum(dims)[:-1]))[dims == d]
    return values[first[:, None] + np.arange(d)]


def bit_sliced_products(x: np.ndarray) -> np.ndarray:
    """Exact cross-products of the columns of an integer matrix and a column of ones, as Python integers."""
    rows, d = x.shape
    low = x.min(axis=0)
    y = np.column_stack((x - low, np.ones(rows, np.int64)))
    bits = [max(1, int(top).bit_length()) for top in y.max(axis=0)]
    of = np.repeat(np.arange(d + 1), bits)
    weight = np.concatenate([np.arange(b) for b in bits])
    planes = np.zeros((len(of), -(-rows // 64) * 8), np.uint8)
    for p, (column, bit) in enumerate(zip(of, weight, strict=True)):
        packed = np.packbits((y[:, column] >> bit) & 1 == 1)
        planes[p, : len(packed)] = packed
    words = planes.view(np.uint64)
    first = np.concatenate(([0], np.cumsum(bits)))
    products = np.zeros((d + 1, d + 1), object)
    for column in range(d + 1):
        for p in range(first[column], first[column + 1]):
            shared = np.bitwise_count(words[first[column] :] & words[p]).sum(axis=1, dtype=np.int64)
            # A plane pair shares at most as many bits as the batch has rows, and no entry has over 40 bits, so 64 bits hold each weighted count.
            products[column, column:] += np.add.reduceat(shared << weight[first[column] :], first[column:-1] - first[column]).astype(object) << int(weight[p])
    products = np.triu(products) + np.triu(products, 1).T
    low = np.append(low, 0).astype(object)
    sums = products[d]
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        dims = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
        for d in np.unique(dims).tolist():
            totals[d] = totals.get(d, 0) + bit_sliced_products(_matrix(batch.column(0), dims, d))
    for d, total in totals.items():
        i, j = np.triu_indices(d + 1)
        sums = pa.array([decimal.Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.record_batch([pa.array(np.full(len(i), d, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), sums], names=["dims", "i", "j", "total"])


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and cross-products of the integer vectors in ``x``, exactly, for the most common length."""
    sums = vectors.select("x").mapInArrow(_partial_sums, _SUMS).groupBy("dims", "i", "j").agg(F.sum("total").alias("total"))
    by_length: dict[int, np.ndarray] = {}
    for r in sums.collect():
        products = by_length.setdefault(r.dims, np.zeros((r.dims + 1, r.dims + 1), object))
        products[r.i, r.j] = products[r.j, r.i] = int(r.total)
    if not by_length:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    _, products = max(by_length.items(), key=lambda kv: (kv[1][-1, -1], kv[0]))
    return products[-1, -1], products[-1, :-1], products[:-1, :-1]


def principal_axes(n: int, sums: np.ndarray, products: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Largest eigenvalues of the covariance, their unit eigenvectors as columns, and the trace."""
    centred = n * products - np.outer(sums, sums)  # n**2 times the covariance, in integers
    covariance = np.array([[a / (n * n) for a in row] for row in centred], float)
    values, vectors = np.linalg.eigh(covariance)
    return values[::-1][:most], vectors[:, ::-1][:, :most], float(np.trace(covariance))


def whiten(
    table: DataFrame, components: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector and component: its whitened coordinate, and how well the whitening worked.

    Returns ``id_col``, ``component`` (from 1, by falling variance), ``n``, ``deviation`` (the
    exact sum over dimensions of (n * x - S)**2, for vector x and the sums S of all), ``whitened``,
    ``explained`` (the component's part of all variance) and ``identity_error`` (largest
    absolute difference between the covariance of the whitened vectors and the identity).

    Vectors that are null, empty or hold a null, non-finite or too large entry are left
    out, and so are vectors of another length than the most common one.  A component
    without variance has a null ``whitened``.  Repeated rows count each time.
    """
    spark = table.sparkSession
    vectors = table.select(table[id_col].alias("id"), whole_numbers(table[vector_col], scale, shift).alias("x")).where("x is not null")
    n, sums, products = scatter(vectors)
    schema = f"`{id_col}` long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not n:
        return spark.createDataFrame([], schema)
    values, axes, trace = principal_axes(n, sums, products, components)
    real = values > LEAST_PART * trace
    axes = axes / np.sqrt(np.where(real, values, 1.0))
    # n * x - S = n * (x - base) - rest, where both terms stay small.
    base, rest = (sums // n).astype(np.int64), (sums % n).astype(np.int64)
    offset, k, d = rest / n, len(values), len(sums)
    squares = sum(r * r for r in rest.tolist())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            y = _matrix(batch.column(1), dims, d) - base
            white = (y - offset) @ axes
            largest = int(np.abs(y).max(initial=0))
            z = y if d * largest * max(largest, n) < 1 << 63 else y.astype(object)
            deviation = n * n * (z * z).sum(axis=1).astype(object) - 2 * n * (z * rest).sum(axis=1).astype(object) + squares
            columns = [
                batch.column(0).filter(pa.array(dims == d)),
                pa.array([decimal.Decimal(v) for v in deviation], pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1, dtype=np.int32) * k), pa.array(white.ravel())),
            ]
            yield pa.record_batch(columns, names=["id", "deviation", "white"])

    id_type = vectors.schema["id"].dataType.simpleString()
    white = write_step(vectors.mapInArrow(project, f"id {id_type}, deviation decimal(38,0), white array<double>"), f"{work_dir(spark, 'whitening')}/white")
    pairs = [(i, j) for i in range(k) for j in range(i, k) if real[i] and real[j]]
    found = white.agg(*(F.covar_pop(F.col("white")[i], F.col("white")[j]) for i, j in pairs)).first() if pairs else []
    error = max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True)), default=None)
    parts = F.array(*(F.lit(float(v / trace) if trace else 0.0) for v in values))
    rows = white.select("id", "deviation", F.posexplode("white").alias("at", "whitened"))
    return rows.select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.when(F.array(*(F.lit(bool(r)) for r in real))[F.col("at")], F.col("whitened")).alias("whitened"),
        parts[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's embeddings on their eight strongest components; a deviation beyond 64 bits is null."""
    white = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))

"""Whitening of embedding vectors: decorrelated components of unit variance.

The covariance is exact. Entries become integers, and a batch of rows is cut
into bit planes: one bit of one dimension for 64 rows to a word. The product of
two dimensions, summed over rows, is then a weighted count of the bits that
their planes share. Each task counts its own rows, Spark adds the tasks' sums as
whole numbers, and they are centred before anything is rounded. Only sums per
pair of dimensions reach the Spark driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.llm.tables import table
from regulus.session import ship_package

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 32
LARGEST = 2.0**50

# An eigenvalue below this share of the largest is rounding, not variance.
NO_VARIANCE = 1e-12

# Rows cut into planes at once. The planes of a dimension then take 1 KB a bit.
BLOCK_ROWS = 8192


def whole_numbers(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``x``, floor(64 * entry) + 1,000,000, of the usable vectors.

    Left out: null and empty vectors, and those with a null, infinite or NaN
    entry. Entries of 2^50 and more, whose squares can't be summed exactly, count
    as infinite.
    """
    entry = F.col("vector")
    usable = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return (
        vectors.select(key, F.col(vector).cast("array<double>").alias("vector"))
        .filter(entry.isNotNull() & (F.size(entry) > 0) & F.coalesce(usable, F.lit(False)))
        .select(key, F.transform(entry, lambda c: F.floor(c * SCALE).cast("bigint") + SHIFT).alias("x"))
    )


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as a matrix, one row each."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), -1)


def scatter(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of the dimensions, and of the products of every two, as Python integers."""
    low = rows.min(axis=0)
    padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), np.int64)
    padded[: len(rows)] = rows - low
    bits, dimensions = max(1, int(padded.max()).bit_length()), padded.shape[1]
    packed = np.stack([np.packbits(((padded >> a) & 1).astype(np.uint8), axis=0).T for a in range(bits)], axis=1)
    planes = np.ascontiguousarray(packed).view(np.uint64)
    # 64-bit sums are exact while the weighted counts of all plane pairs fit
    number = np.int64 if 2 * bits + len(rows).bit_length() < 63 else object
    weights = np.array([1 << a for a in range(bits)], number)
    sums = (np.bitwise_count(planes).sum(axis=2, dtype=np.int64) * weights).sum(axis=1).astype(object)
    products = np.zeros((dimensions, dimensions), object)
    for i in range(dimensions):
        for a in range(bits):
            shared = np.bitwise_count(planes[i:] & planes[i, a]).sum(axis=2, dtype=np.int64)
            products[i, i:] += ((shared * weights).sum(axis=1) * weights[a]).astype(object)
        products[i:, i] = products[i, i:]
    # back from the shifted entries to those given
    low = low.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + len(rows) * np.outer(low, low)
    return sums + len(rows) * low, products


def _task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a task's rows: ``i`` and ``j`` name the dimensions, and i = -1 stands for the sum of j alone."""
    sums = products = 0
    for batch in batches:
        rows = _matrix(batch["x"]) if batch.num_rows else []
        for first in range(0, len(rows), BLOCK_ROWS):
            more_sums, more_products = scatter(rows[first : first + BLOCK_ROWS])
            sums, products = sums + more_sums, products + more_products
    if isinstance(sums, int):
        return
    upper = np.triu_indices(len(sums))
    i, j = np.concatenate([np.full(len(sums), -1), upper[0]]), np.concatenate([np.arange(len(sums)), upper[1]])
    total = [Decimal(int(value)) for value in [*sums, *products[upper]]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total, pa.decimal128(38, 0))], names=["i", "j", "total"]
    )


@dataclass(frozen=True)
class Whitening:
    """What a fit found: the number of vectors, exact sums, and unit components by falling variance."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit(numbers: DataFrame) -> Whitening | None:
    """Fit on every vector of ``x`` of the most frequent length (of several, the longest). None without vectors."""
    ship_package(numbers.sparkSession)
    best = numbers.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if best is None:
        return None
    n, length = best["count"], best.length
    found = numbers.filter(F.size("x") == length).select("x").mapInArrow(_task_sums, "i int, j int, total decimal(38,0)")
    totals = found.groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()
    sums = np.zeros(length, object)
    for row in totals:
        if row.i < 0:
            sums[row.j] = int(row.total)
    covariance = np.zeros((length, length))
    for row in totals:
        if row.i >= 0:
            centred = n * int(row.total) - sums[row.i] * sums[row.j]
            covariance[row.i, row.j] = covariance[row.j, row.i] = centred / n**2
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > NO_VARIANCE * max(values.max(), 0)]
    return Whitening(n, tuple(sums), vectors[:, order].T.copy(), values[order], values[order] / max(np.trace(covariance), np.finfo(float).tiny))


def whiten(numbers: DataFrame, model: Whitening, components: int = COMPONENTS, key: str = "vec_id") -> DataFrame:
    """``key``, ``deviation`` and the ``whitened`` coordinates of every vector that has the model's length.

    deviation is the exact sum over dimensions of (n * x - sum of x)^2, a
    decimal(38,0), or null beyond that. There are fewer coordinates than asked for if the vectors
    vary in fewer directions.
    """
    turned = (model.components[:components] / np.sqrt(model.variances[:components, None])).T
    sums, n, length = np.array(model.sums, object), model.n, len(model.sums)
    # the mean in two parts, so that subtracting it loses nothing near it
    whole = np.array([int(s) // n for s in sums], np.int64)
    rest = np.array([(int(s) % n) / n for s in sums])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch["x"]) - whole
            coordinates = (rows - rest) @ turned
            # n * x - S is n * (x - S // n) - S % n; Python integers hold the squares
            small = int(np.abs(rows).max() + 1) * n < 2**31 // max(1, int(length**0.5) + 1)
            steps = rows * n - np.array([int(s) % n for s in sums]) if small else rows.astype(object) * n - sums % n
            deviation = [Decimal(int(d)) if d < 10**38 else None for d in (steps * steps).sum(axis=1)]
            flat = pa.array(coordinates.ravel())
            offsets = pa.array(np.arange(len(rows) + 1) * coordinates.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch[key], pa.array(deviation, pa.decimal128(38, 0)), pa.ListArray.from_arrays(offsets, flat)],
                names=[key, "deviation", "whitened"],
            )

    kind = numbers.schema[key].dataType.simpleString()
    same = numbers.filter(F.size("x") == length).select(key, "x")
    return same.mapInArrow(apply, f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry, in absolute terms, of the covariance of ``whitened`` minus the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a column of ones turns the products into the count and the sums too
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            rows = _matrix(batch["whitened"]) if batch.num_rows else np.zeros((0, components))
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "total"])

    sums = whitened.select("whitened").mapInArrow(products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros((components + 1) ** 2)
    for row in sums.collect():
        total[row.place] = row.total
    total = total.reshape(components + 1, components + 1)
    means = total[0, 1:] / total[0, 0]
    return float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(means, means) - np.eye(components)).max())


def embedding_components(spark: SparkSession, source: str) -> DataFrame:
    """One row per usable embedding and component: the whitened coordinate and how much variance the component holds.

    Empty tables, and tables whose vectors are all alike, give no rows. A
    deviation too large for a long is null.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    numbers = whole_numbers(table(spark, source, "embeddings"))
    model = fit(numbers)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)
    whitened = whiten(numbers, model)
    components = min(COMPONENTS, len(model.variances))
    error = identity_error(whitened, components)
    explained = F.array(*[F.lit(float(share)) for share in model.explained[:components]])
    return whitened.select("vec_id", F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )

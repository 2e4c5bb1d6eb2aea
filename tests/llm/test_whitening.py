"""Whitened embeddings against NumPy, on small vectors that the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regulus.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    return (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 2).astype(np.float32)


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return whitening.embedding_components(spark, folder)


@pytest.mark.parametrize("span", [3, 2**20, 2**40])
def test_scatter_is_exact(span):
    rows = np.random.default_rng(span).integers(-span, span, (70, 4))
    sums, products = whitening.scatter(rows)
    exact = rows.astype(object)
    assert (products == exact.T @ exact).all() and (sums == exact.sum(axis=0)).all()


def test_components_match_numpy(spark, scratch, vectors):
    odd = [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0], 1), (902, [float("nan")] * 5, 1), (903, [float("inf")] * 5, 1), (904, [], 1)]
    found = write(spark, scratch, [(i, row.tolist(), None) for i, row in enumerate(vectors)] + odd).toPandas()
    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    n, covariance = len(x), np.cov(x.T, bias=True)
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    assert len(found) == n * 5 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    table = found.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    assert np.allclose(np.cov(table.T, bias=True), np.eye(5), atol=1e-9)
    # distances between whitened vectors don't depend on the signs of components
    centred = x - x.mean(axis=0)
    assert np.allclose((table**2).sum(axis=1), np.einsum("ij,jk,ik->i", centred, np.linalg.inv(covariance), centred))
    first = found[found.component == 1].sort_values("vec_id")
    assert (first.deviation.to_numpy() == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert np.allclose(found.groupby("component").explained.first(), values / values.sum())


def test_tables_without_variance(spark, tmp_path):
    assert write(spark, str(tmp_path / "none"), []).count() == 0
    assert write(spark, str(tmp_path / "nulls"), [(1, None, None)]).count() == 0
    assert write(spark, str(tmp_path / "same"), [(i, [1.0, 2.0], None) for i in range(5)]).count() == 0
    line = write(spark, str(tmp_path / "line"), [(i, [float(i), 1.0], None) for i in range(5)] + [(9, [1.0], None)])
    assert line.groupBy("component").count().collect() == [(1, 5)]


def test_huge_entries_count_as_infinite(spark):
    rows = spark.createDataFrame([(1, [1e38, 1.0], 0), (2, [-0.01, 1.0], 0)], SCHEMA)
    assert whitening.whole_numbers(rows).select("vec_id", "x").collect() == [(2, [999_999, 1_000_064])]
    assert whitening.whole_numbers(rows.withColumn("x", F.lit(1))).count() == 1

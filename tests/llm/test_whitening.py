"""Whitened vectors against a direct eigenvalue decomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelforge.llm import whitening


def symmetric(seed, values):
    turned = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turned * values @ turned.T


def test_counts_of_eigenvalues():
    for seed in range(20):
        values = np.random.default_rng(seed).integers(-3, 4, 9).astype(float)
        assert [whitening.eigenvalues_above(symmetric(seed, values), x) for x in (-3.5, -0.5, 0.5, 2.5)] == [
            (values > x).sum() for x in (-3.5, -0.5, 0.5, 2.5)
        ]
    assert whitening.eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


@pytest.mark.parametrize(
    "values", [np.arange(1.0, 41), np.ones(30), np.repeat([5.0, 2, 1e-3], 9), np.array([1e6, 1, 1, 0, 0]), np.array([3.0])]
)
def test_leading_components(values):
    matrix = symmetric(1, values)
    found, vectors = whitening.leading_components(matrix, 16)
    want = np.sort(values[values > 0])[::-1][:16]
    assert np.allclose(found, want, rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * values.max())


def test_whitened_vectors(spark):
    choose = np.random.default_rng(3)
    vectors = choose.integers(-50, 50, (300, 6)) * np.array([9, 5, 3, 2, 1, 0]) + 1_000_000
    vectors[200:] = vectors[0]
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)] + [(900, [1, 2], 0.5), (901, [], 0.5), (902, None, 0.5)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<bigint>, n double").repartition(4)
    got = whitening.whiten_vectors(df, "vec_id", "vector", 16).orderBy("id", "component").toPandas()
    distinct = np.unique(vectors, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[:0:-1], directions[:, :0:-1]
    assert len(got) == 300 * 5 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-12
    own = got["whitened"].to_numpy().reshape(300, 5)
    want = (vectors - mean) @ directions / np.sqrt(values)
    assert np.allclose(own * np.sign((own * want).sum(axis=0)), want)
    assert np.allclose(got["explained"][:5], values / values.sum())
    away = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(v, distinct.sum(axis=0), strict=True)) for v in vectors]
    assert got["deviation"][::5].tolist() == away


def test_sums_of_squares_beyond_64_bits():
    assert whitening._deviations(np.array([[2**31, 2**31], [2**32, 2**32]])).to_pylist() == [None, None]
    assert whitening._deviations(np.array([[2**31, 5]])).to_pylist() == [2**62 + 25]


def test_vectors_without_variance(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<bigint>")
    assert whitening.whiten_vectors(none, "vec_id", "vector", 16).count() == 0
    equal = spark.range(5).select("id", F.array(F.lit(3), F.lit(4)).alias("vector"))
    assert whitening.whiten_vectors(equal, "id", "vector", 16).count() == 0

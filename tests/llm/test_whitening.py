"""Whitened vectors against numpy's own decomposition of the same fixed-point vectors."""

from __future__ import annotations

import math

import numpy as np

from ledgerlens.llm.whitening import one_sided_jacobi, pivoted_cholesky, whiten

SCHEMA = "component string, vec_id long, embedding array<double>"
RNG = np.random.default_rng(11)


def table(spark, vectors):
    return spark.createDataFrame([("x", n, v) for n, v in enumerate(vectors)], SCHEMA)


def check(spark, vectors, taken, components=4):
    """Rows of ``whiten`` over ``vectors``, of which those at ``taken`` count, against a direct computation."""
    rows = whiten(table(spark, vectors)).toPandas()
    x = {n: [math.floor(256 * c) for c in vectors[n]] for n in taken}
    fit = np.array(sorted(set(map(tuple, x.values()))), object)
    sums = fit.sum(axis=0)
    centred = ((fit * len(fit) - sums) / len(fit)).astype(float)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1], directions[:, ::-1]
    assert sorted(zip(rows["vec_id"], rows["component"])) == sorted((n, k) for n in taken for k in range(1, components + 1))
    assert set(rows["n"]) == {len(fit)} and rows["identity_error"].max() < 1e-9
    for k, part in rows.groupby("component"):
        mine = np.array([((np.array(x[n], object) * len(fit) - sums) / len(fit)).astype(float) @ directions[:, k - 1]
                         for n in part["vec_id"]]) / np.sqrt(values[k - 1])
        assert min(np.abs(part["whitened"] - mine).max(), np.abs(part["whitened"] + mine).max()) < 1e-7
        assert np.allclose(part["explained"], values[k - 1] / values.sum(), rtol=1e-9)
    for n, deviation in zip(rows["vec_id"], rows["deviation"]):
        assert int(deviation) == ((np.array(x[n], object) * len(fit) - sums) ** 2).sum()


def test_equals_direct_decomposition_with_odd_rows(spark):
    vectors = [list(map(float, v)) for v in RNG.normal(size=(300, 7)) @ RNG.normal(size=(7, 7)) + 3]
    vectors += vectors[:40] + [vectors[0]] * 50
    good = range(len(vectors))
    odd = [None, [], [1.0] * 6, [None] + [1.0] * 6, [math.nan] + [1.0] * 6, [math.inf] + [1.0] * 6, [1e300] * 7]
    check(spark, vectors + odd, good)


def test_large_values_stay_exact(spark):
    vectors = [[1e12 + float(a), float(b), -1e12 + float(a) * 2 + float(b % 3)] for a, b in RNG.integers(0, 1000, (60, 2))]
    check(spark, vectors, range(60), components=3)


def test_fewer_directions_than_components(spark):
    line = [[float(i), 2.0 * i, -float(i)] for i in range(9)]
    assert [r["component"] for r in whiten(table(spark, line)).select("component").distinct().collect()] == [1]
    assert whiten(table(spark, [[1.0, 2.0]] * 5)).count() == whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [None, None])).count() == 0


def test_factors_of_nearly_singular_matrices():
    for size in (1, 2, 5, 33):
        basis, _ = np.linalg.qr(RNG.normal(size=(size, size)))
        values = 10.0 ** -np.linspace(0, 9, size)
        matrix = basis * values @ basis.T
        factor = pivoted_cholesky((matrix + matrix.T) / 2)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-14)
        found, vectors = one_sided_jacobi(factor)
        assert np.allclose(found, values, rtol=1e-5) and np.allclose(vectors @ vectors.T, np.eye(size), atol=1e-12)
        assert np.allclose(np.abs(np.einsum("ij,ji->i", vectors, basis)), 1, atol=1e-5)

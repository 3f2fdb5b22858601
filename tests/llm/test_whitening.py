"""Whitening against plain numpy and exact arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from cardlake.llm.whitening import eigenvectors, embedding_components, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def symmetric(values, seed=0):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (basis * values) @ basis.T, basis


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(10, 1, 40),
        np.r_[5, 5 - 1e-9, 5 - 3e-9, 2, 2, np.linspace(1, 0.1, 20)],
        np.r_[1e6, np.full(10, 1.0)],
        np.ones(6), np.zeros(4), np.array([3.0]),
    ],
)
def test_eigenvectors_are_exact_to_double_precision(values):
    matrix, _ = symmetric(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    size = max(1.0, values.max())
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * size)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size


def test_close_eigenvalues_keep_their_own_vectors():
    matrix, basis = symmetric(np.array([4.0, 4 - 1e-6, 1.0, 0.5]), seed=3)
    _, vectors = eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(np.abs((basis * vectors).sum(axis=0)) - 1).max() < 1e-12
    assert np.abs(basis[:, 0] @ vectors[:, 1]) < 1e-8


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_components_equal_plain_numpy(spark, data_root, scale):
    table = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").collect()
    kept = [r for r in table if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in r.embedding] for r in kept], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    centred = np.array([[float(Fraction(int(v)) - Fraction(int(s), n)) for v, s in zip(row, sums)] for row in x])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    found = embedding_components(spark, f"{data_root}/{scale}").collect()
    assert len(found) == 8 * n and {r.n for r in found} == {n}
    exact = sorted((r.vec_id, sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums))) for r, row in zip(kept, x))
    for k in range(1, 9):
        rows = [r for r in found if r.component == k]
        assert sorted((r.vec_id, r.deviation) for r in rows) == exact
        mine = np.array([r.whitened for r in sorted(rows, key=lambda r: (r.vec_id, r.whitened))])
        plain = centred @ vectors[:, -k] / math.sqrt(values[-k])
        ways = [np.array([w for _, w in sorted(zip((r.vec_id for r in kept), sign * plain))]) for sign in (1, -1)]
        assert min(np.abs(mine - way).max() for way in ways) < 1e-6
        assert rows[0].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
    assert max(r.identity_error for r in found) < 1e-10


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, None), (5, [None, 1.0]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (None, [0.5, -1.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", vector string, id int")
    found = whitened_embeddings(table).collect()
    assert sorted((str(r.id), r.component) for r in found) == sorted((i, c) for i in ("1", "1", "2", "3", "None") for c in (1, 2))
    assert found[0].n == 5 and found[0].identity_error < 1e-10


def test_constant_and_huge_vectors(spark):
    same = whitened_embeddings(spark.createDataFrame([(1, [2.0, 2.0]), (2, [2.0, 2.0])], SCHEMA)).collect()
    assert {(r.deviation, r.whitened, r.explained) for r in same} == {(0, None, None)}
    huge = whitened_embeddings(spark.createDataFrame([(1, [1e300]), (2, [-1e300]), (3, [0.0])], SCHEMA)).collect()
    assert {r.id: r.deviation for r in huge} == {1: None, 2: None, 3: 0}
    assert whitened_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []

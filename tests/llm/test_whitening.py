"""Whitened embeddings against numpy's own eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from touchpoints.llm import whitening


@pytest.mark.parametrize("kind", ["random", "repeated", "close", "diagonal", "low rank", "scaled"])
def test_leading_components_equal_a_full_decomposition(kind):
    rng = np.random.default_rng(4)
    values = {
        "random": rng.uniform(1, 100, 40), "repeated": np.repeat([9.0, 5.0, 5.0, 5.0, 1.0], 8), "close": 3 + np.arange(40) * 1e-9,
        "diagonal": np.arange(1.0, 41), "low rank": np.r_[7.0, 3.0, np.zeros(38)], "scaled": 10.0 ** np.arange(-20, 20),
    }[kind]
    turn = np.eye(40) if kind == "diagonal" else np.linalg.qr(rng.normal(size=(40, 40)))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_components(matrix)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1][: len(found)]
    assert len(found) == (2 if kind == "low rank" else 8)
    assert np.abs(found - expected).max() < 1e-11 * values.max()
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-11 * values.max()


def test_counts_of_eigenvalues():
    matrix = np.diag([1.0, 2, 2, 5]) + 0.0
    sliced = whitening.tridiagonal(matrix)
    assert [whitening.eigenvalues_above(x, *sliced) for x in (0.5, 1.5, 3, 6)] == [4, 3, 1, 0]


def _rows(n, rng):
    vectors = (rng.normal(size=(n, 12)) * np.arange(1, 13)).astype(np.float32)
    return [(i, v.tolist()) for i, v in enumerate(vectors)], np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000


def test_whitened_vectors(spark):
    rows, x = _rows(800, np.random.default_rng(5))
    odd = [(-1, None), (-2, []), (-3, [float("nan")] * 12), (-4, [1.0] * 11 + [None]), (-5, [1.0] * 11), (-6, [float("inf")] * 12), (-7, [1e30] * 12)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, whitened string").repartition(5)
    found, model = whitening.whitened(table)
    out = {r.vec_id: r for r in found.collect()}
    centred = x - x.sum(0) / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.array([out[i].whitened for i in range(len(x))])
    assert set(out) == set(range(len(x))) and model.n == len(x)
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9
    assert [out[i].deviation for i in range(len(x))] == [sum(int(d) ** 2 for d in len(x) * v - x.sum(0)) for v in x]
    assert whitening.identity_error(found, 8) < 1e-9
    assert np.allclose(model.explained, values[::-1][:8] / values.sum())


def test_deviations_beyond_64_bits():
    x = np.array([[100_000, 7], [-5_000_000_000, 99]])
    model = whitening.Whitening(3_000_000_000, np.array([12_345, -6_789]), np.zeros(0), np.zeros((0, 2)), np.zeros(0))
    assert model.deviations(x // 1000) == [sum((3_000_000_000 * (int(v) // 1000) - s) ** 2 for v, s in zip(row, (12_345, -6_789), strict=True)) for row in x]


def test_tables_without_spread(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened(spark.createDataFrame([], schema))[0].count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, None)], schema))[0].count() == 0
    same, model = whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema))
    assert [(r.deviation, r.whitened) for r in same.collect()] == [(0, [])] * 2 and whitening.identity_error(same, len(model.eigenvalues)) == 0

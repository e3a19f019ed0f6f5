"""Whitening against numpy's own eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from pairwise.llm.spectrum import count_above, leading_eigenpairs
from pairwise.llm.whitening import fit_whitening, identity_error, whiten


@pytest.mark.parametrize(
    "values",
    [[5.0], [3.0, 3.0, 3.0, 0.0], [7.0] * 6 + [2.0] * 6, list(10.0 ** -np.arange(20)), [5.0, 5.0 + 1e-13, 1e6, 1.0], list(range(1, 41))],
)
def test_eigenpairs_of_hard_spectra(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values),) * 2))
    matrix = (turn * np.array(values)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 32)
    want = sorted((v for v in values if v > 5e-10 * max(values)), reverse=True)[:32]
    assert np.allclose(found, want, rtol=1e-6, atol=1e-13 * max(values))
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-12 * max(values)
    middle = (max(values) + min(values)) / 2 + 0.123
    assert count_above(matrix, middle) == sum(v > middle for v in values)


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) + [50, 0, 0, -3, 0, 0]).tolist()
    vectors += [vectors[0]] * 200  # a third of the rows are one vector
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [1.0] * 5 + [float("inf")]]
    rows = [(k, v, k) for k, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, deviation int").repartition(7)
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    model = fit_whitening(df, most=4)
    assert model.n == len(x) and (model.sums == x.sum(axis=0)).all()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert identity_error(df, model) < 1e-9
    got = {r.row.vec_id: r for r in whiten(df, model).collect()}
    assert got.keys() == set(range(len(x)))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array([got[k].whitened for k in range(len(x))])
    signs = np.sign((whitened * want).sum(axis=0))
    assert np.abs(whitened * signs - want).max() < 1e-8
    exact = [sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert [got[k].deviation for k in range(len(x))] == exact


def test_vectors_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert fit_whitening(spark.createDataFrame([(1, None)], schema)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    model = fit_whitening(same)
    assert len(model.values) == 0 and identity_error(same, model) == 0
    assert [(r.deviation, r.whitened) for r in whiten(same, model).collect()] == [(0, []), (0, [])]

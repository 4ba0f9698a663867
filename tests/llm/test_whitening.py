"""Whitening against a library eigensolver and the definition of the identity covariance."""

import numpy as np
import pytest

from railpulse.llm import whitening

SCHEMA = "vec_id long, vector array<double>, whitened string, entry int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(vectors)], SCHEMA)


def orthogonal(size):
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


@pytest.mark.parametrize("variances", [
    [5.0], [0.0, 0.0], [1.0] * 6, [3.0, 3, 3, 1, 0, 0], list(np.geomspace(1e6, 1e-6, 24)), [1 + 1e-13, 1.0, 1 - 1e-13], [2.0, 1, 0]])
def test_directions(variances):
    turn = orthogonal(len(variances))
    matrix = turn @ np.diag(variances) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.principal_directions(matrix)
    scale = max(variances) or 1
    assert np.allclose(values, sorted(variances, reverse=True), rtol=0, atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(variances)), atol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values) < 1e-13 * scale * len(variances)


def test_equal_diagonals_split():
    ring = np.array([[1, 0.5, 0, 0.5], [0.5, 1, 0.5, 0], [0, 0.5, 1, 0.5], [0.5, 0, 0.5, 1]])
    assert np.allclose(whitening.principal_directions(ring)[0], [2, 1, 1, 0], atol=1e-14)


def test_whitened_rows_keep_precision_beside_a_large_offset(spark):
    points = np.random.default_rng(8).normal(size=(500, 6)) @ np.diag([9, 5, 3, 2, 1, 0.1]) @ orthogonal(6) + 1e7
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = frame(spark, points.tolist() + odd)
    model = whitening.fit(rows)
    out = whitening.whiten(rows, model, 4)
    assert out.columns == ["vec_id", "vector", "entry", "whitened"]
    got = np.array([r.whitened for r in out.orderBy("vec_id").collect()])
    values, vectors = np.linalg.eigh(np.cov(points.T, bias=True))
    want = (points - points.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert model.count == 500 and np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-6)
    assert np.allclose(model.explained(), values[::-1] / values.sum(), rtol=1e-6)
    assert whitening.identity_error(out, 4) < 1e-8
    assert np.abs(np.cov(got.T, bias=True) - np.eye(4)).max() < 1e-8


def test_without_variance_or_rows(spark):
    same = frame(spark, [[1.0, 2.0]] * 3)
    model = whitening.fit(same)
    assert [r.whitened for r in whitening.whiten(same, model, 2).collect()] == [[0.0, 0.0]] * 3
    assert list(model.explained()) == [0, 0] and whitening.identity_error(whitening.whiten(same, model, 2), 2) == 0
    none = whitening.fit(same.limit(0))
    assert none.count == 0 and whitening.whiten(same, none, 2).count() == 0

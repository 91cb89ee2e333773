"""Whitening against the eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from tagtrail.llm.whitening import singular_components, whiten


def eigen(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    return values[::-1], vectors[:, ::-1]


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string, whitened string")


@pytest.mark.parametrize("width", [5, 40, 300])
def test_components_of_a_matrix(width):
    rng = np.random.default_rng(width)
    x = rng.normal(size=(500, width)) * np.linspace(3, 0.2, width) ** 2
    passes = []
    axes, values = singular_components(lambda w: passes.append(1) or x.T @ (x @ w), width, 4)
    _, want, right = np.linalg.svd(x, full_matrices=False)
    assert np.allclose(values, want[:4], rtol=1e-12)
    assert np.allclose(np.abs((axes * right[:4].T).sum(0)), 1, atol=1e-12)
    assert len(passes) <= -(-width // 4)


def test_equal_deviations_and_low_rank():
    x = np.diag([2.0, 2.0, 2.0, 1.0, 1.0, 0.5])
    axes, values = singular_components(lambda w: x.T @ (x @ w), 6, 4)
    assert np.allclose(values, [2, 2, 2, 1]) and np.allclose(axes.T @ axes, np.eye(4))
    x = np.outer(np.arange(9.0), np.arange(30.0))
    axes, values = singular_components(lambda w: x.T @ (x @ w), 30, 4)
    assert values.shape == (1,) and np.isclose(values[0], np.linalg.norm(x))


def test_whitened_rows(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 24)) @ rng.normal(size=(24, 24)) * 40)
    x[200:] = x[:100]  # repeated vectors are learned from once
    got, model = whiten(frame(spark, [(i, v.tolist(), None, "x") for i, v in enumerate(x)]))
    places = np.array([r.whitened for r in sorted(got.collect())])
    values, vectors = eigen(x)
    want = (x - np.unique(x, axis=0).mean(0)) @ vectors[:, :4] / np.sqrt(values[:4])
    assert np.allclose(places * np.sign((places * want).sum(0)), want, atol=1e-9)
    assert model.count == 200 and np.allclose(model.variances / model.total, values[:4] / values.sum())
    assert model.identity_error < 1e-10
    assert np.allclose(np.cov(places[:200].T, bias=True), np.eye(4), atol=1e-9)


def test_odd_vectors(spark):
    rows = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0, 2.0]), (5, [1.0, 2.0]), (None, [3.0, 2.0]),
            (7, []), (8, [4.0])]
    got, model = whiten(frame(spark, [(i, v, "", "") for i, v in rows]))
    assert sorted((r.vec_id or 0) for r in got.collect()) == [0, 5, 5, 7, 8]
    assert model.count == 4 and len(model.variances) == 2
    same, model = whiten(frame(spark, [(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")]))
    assert [r.whitened for r in same.collect()] == [[], []] and model.total == 0
    nothing, model = whiten(frame(spark, []))
    assert nothing.count() == 0 and model.count == 0

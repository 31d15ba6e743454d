"""Whitened vectors against a full eigendecomposition of all vectors in memory."""

import math

import numpy as np
import pytest

from paysieve.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n long"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", 0) for i, v in vectors], SCHEMA)


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5, 0.1], [5, 5, 5, 1, 0], [3, 3 - 1e-9, 2, 1, 1], [2, 0, 0, 0, 0], [0] * 5, [1]])
def test_leading_components(values):
    q = np.linalg.qr(np.random.default_rng(4).normal(size=(len(values),) * 2))[0]
    matrix = q * values @ q.T
    found, vectors = leading_components((matrix + matrix.T) / 2, 4)
    expected = [v for v in values[:4] if v > 0]
    assert np.allclose(found, expected, rtol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)


def test_equals_decomposition_in_memory(spark):
    draw = np.random.default_rng(5)
    # Invented vectors of unlike spread; every tenth is a copy.
    vectors = (draw.normal(size=(500, 12)) * np.arange(1, 13) + 3).astype(np.float32)
    vectors[::10] = vectors[1]
    rows = list(enumerate(vectors.tolist())) + [(7, vectors[7].tolist()), (900, None), (901, [math.nan] * 12), (902, [None] * 12), (903, [math.inf] * 12), (904, []), (905, [1.0]), (None, [0.0] * 12)]
    found = whiten(table(spark, rows)).collect()
    x = {i: np.floor(np.array(v, float) * 256) for i, v in rows if v and len(v) == 12 and None not in v and np.isfinite(v).all()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, components = values[::-1][:4], components[:, ::-1][:, :4]
    sums = [int(s) for s in fit.sum(axis=0)]
    assert sorted(str(r.vec_id) for r in found) == sorted([*map(str, x), "7"])
    signs = np.sign(np.array(found[0].whitened) * ((x[found[0].vec_id] - fit.mean(axis=0)) @ components))
    for r in found:
        assert r.n == len(fit) and r.identity_error < 1e-9
        assert np.allclose(r.explained, values / np.trace(np.cov(fit.T, bias=True)), rtol=1e-10)
        assert np.allclose(np.array(r.whitened) * signs, (x[r.vec_id] - fit.mean(axis=0)) @ components / np.sqrt(values), atol=1e-9)
        assert r.deviation == sum((len(fit) * int(a) - s) ** 2 for a, s in zip(x[r.vec_id], sums))


def test_deviation_of_large_numbers_is_exact(spark):
    rows = [(0, [2.0**40, 1.0]), (1, [-(2.0**40), 3.0]), (2, [5.0, 0.0])]
    found = {r.vec_id: r.deviation for r in whiten(table(spark, rows)).collect()}
    x = {i: [int(c * 256) for c in v] for i, v in rows}
    sums = [sum(v[k] for v in x.values()) for k in range(2)]
    assert found == {i: sum((3 * v[k] - sums[k]) ** 2 for k in range(2)) for i, v in x.items()}


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, []), (2, None)]])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors)).count() == 0


def test_vectors_without_spread(spark):
    assert [(r.vec_id, r.whitened, r.n) for r in whiten(table(spark, [(1, [0.5, 2.0]), (2, [0.5, 2.0])])).collect()] == [(1, [], 1), (2, [], 1)]

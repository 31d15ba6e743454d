"""Links and neighbours of vectors against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm import similar_vectors as module
from paysieve.llm.hilbert import hilbert_keys
from paysieve.llm.nearest_vectors import nearest_vectors
from paysieve.llm.similar_vectors import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors():
    """Invented vectors: random ones, clouds around some of them, exact copies and unusable ones."""
    r = np.random.default_rng(4)
    x = r.normal(size=(900, 16))
    for i in range(300, 700):
        x[i] = x[i % 40] + r.normal(size=16) * r.choice([0.05, 0.1, 0.15, 0.2])
    x[700:760] = x[3]
    rows = [(int(i), [float(c) for c in np.float32(v)], int(i) % 2) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [], [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[3][1], None)]
    return rows


def test_hilbert_neighbours_touch():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = hilbert_keys(grid, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("cell, block", [(8192, 2048), (60, 50)])
def test_links_equal_brute_force(spark, monkeypatch, cell, block):
    monkeypatch.setattr(module, "CELL", cell)
    monkeypatch.setattr(module, "BLOCK", block)
    rows = made_up_vectors()
    x = np.array([v for i, v, _ in rows if i < 1000], float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(900) % 2
    link = (unit @ unit.T >= 0.98) & (label[:, None] == label[None])
    np.fill_diagonal(link, False)
    group = np.arange(900)
    while (new := np.minimum(group, np.where(link, group[None], 900).min(axis=1))).tolist() != group.tolist():
        group = new
    want = [(i, int(link[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(900)]
    want += [(i, 0, i, True) for i, _, _ in rows if i >= 1000]
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == want


def test_recall_and_order_of_neighbours(spark):
    rows = made_up_vectors()
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    x = {i: np.array(v, float) for i, v, _ in rows if i < 1000 or i == 2000}
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        assert r.score == pytest.approx(float(x[r.query_id] @ x[r.vec_id]), rel=1e-12)
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert set(found) == {i for i in x if i % 20 == 0}
    hits = 0
    for q, near in found.items():
        assert near == sorted(near) and len(near) == 20 and q not in [i for _, i in near]
        best = sorted((-float((x[q] * v).sum()), i) for i, v in x.items() if i != q)[:20]
        hits += len({i for _, i in best} & {i for _, i in near})
    assert hits >= 0.9 * 20 * len(found)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_vectors(empty).count() == 0
    assert nearest_vectors(empty, F.col("vec_id") % 20 == 0).count() == 0

"""Whitening, nearest neighbours and hard negatives against plain versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcast.llm import hard_negatives as negatives_module
from tripcast.llm import vectors
from tripcast.llm.hard_negatives import SplitTree, hard_negatives
from tripcast.llm.vector_search import nearest_neighbours
from tripcast.llm.whitening import eigenpairs, inertia, intervals, whiten

FIELDS = "vec_id long, embedding array<float>, label int, score int, id string, rank string"
NAN, INF = math.nan, math.inf


def rows_of(spark, rows):
    """A table with extra columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, v, label, 1, "x", None) for i, v, label in rows], FIELDS).repartition(3)


@pytest.fixture(scope="module")
def made():
    """Made-up clustered vectors with ties, copies and rows that can't take part."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + random.normal(size=12) * 0.4).astype(np.float32).tolist(), i % 4) for i in range(700)]
    rows += [(700 + i, rows[i % 3][1], i % 4) for i in range(60)]
    odd = [None, [], [1.0] * 11, [1.0] * 11 + [None], [NAN] * 12, [INF] + [1.0] * 11, [0.0] * 12]
    return rows + [(800 + 100 * i, v, 1) for i, v in enumerate(odd)] + [(None, rows[0][1], 1), (1600, rows[5][1], None)]


def usable(rows):
    return [r for r in rows if r[1] and len(r[1]) == 12 and all(x is not None and math.isfinite(x) for x in r[1])]


def test_whitened_vectors_have_unit_variance(spark, made):
    kept = usable(made)
    codes = np.floor(64 * np.array([v for _, v, _ in kept], float)).astype(int) + 1000
    got = whiten(rows_of(spark, made), components=8, steps=64, offset=1000).toPandas()
    assert len(got) == len(kept) and (got["n"] == len(kept)).all()
    deviations = ((len(kept) * codes - codes.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted(got["deviation"]) == sorted(deviations.tolist())
    values, axes = np.linalg.eigh(np.cov(codes.T, bias=True))
    assert got["explained"][0] == pytest.approx(values[::-1][:8] / values.sum(), rel=1e-12)
    by_id = dict(zip(got["id"].dropna(), got["whitened"][got["id"].notna()]))
    plain = (codes - codes.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    for (i, *_), want in zip(kept, plain):
        if i is not None:
            assert np.abs(by_id[i]) == pytest.approx(np.abs(want), abs=1e-9)
    assert got["identity_error"].max() < 1e-9


def test_whitening_leaves_out_directions_without_variance(spark):
    flat = whiten(rows_of(spark, [(i, [float(i), 2.0 * i, 7.0], 0) for i in range(5)])).collect()
    assert [len(r.whitened) for r in flat] == [1] * 5
    assert [len(r.whitened) for r in whiten(rows_of(spark, [(1, [1.0, 2.0], 0)] * 3)).collect()] == [0] * 3
    assert whiten(rows_of(spark, [(1, None, 0)])).collect() == []


def test_close_and_equal_eigenvalues_are_all_found():
    random = np.random.default_rng(2)
    axes = np.linalg.qr(random.normal(size=(40, 40)))[0]
    values = np.sort(np.concatenate([[5.0] * 12, 5 + 1e-7 * np.arange(3), np.linspace(1, 4.9, 25)]))
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    above = inertia(matrix)
    assert [above(x) for x in (0.5, 4.95, 6)] == [40, 15, 0]
    found = [eigenpairs(matrix, *part) for part in intervals(above, 0.1, 8.0, 40)]
    assert np.sort(np.concatenate([v for v, _ in found])) == pytest.approx(values, abs=1e-11)
    basis = np.concatenate([rows for _, rows in found])
    assert np.abs(basis @ basis.T - np.eye(40)).max() < 1e-6


def plain_neighbours(rows, k):
    kept = [(i, np.array(v, float)) for i, v, _ in usable(rows) if i is not None and any(v)]
    result = []
    for q, a in kept:
        if q % 100 == 0:
            near = sorted((math.sqrt(np.square(a - b).sum()), i) for i, b in kept if i != q)[:k]
            result += [(q, rank, i, score) for rank, (score, i) in enumerate(near, 1)]
    return sorted(result)


@pytest.mark.parametrize("bytes_a_block", [8 << 20, 300])
def test_nearest_neighbours_equal_full_comparison(spark, made, monkeypatch, bytes_a_block):
    """Small blocks: more than are broadcast, so they are dealt out by number and slot."""
    monkeypatch.setattr(vectors, "BLOCK_BYTES", bytes_a_block)
    monkeypatch.setattr(vectors, "BROADCAST_BLOCKS", 1)
    got = sorted(tuple(r) for r in nearest_neighbours(rows_of(spark, made), F.col("vec_id") % 100 == 0, k=7).collect())
    assert got == plain_neighbours(made, 7)


def test_few_vectors_have_few_neighbours(spark):
    search = lambda rows: nearest_neighbours(rows_of(spark, rows), F.col("vec_id") == 0).select("id").collect()
    assert [r.id for r in search([(0, [1.0], 0), (1, [3.0], 0), (2, [2.0], 0)])] == [2, 1]
    assert search([(0, [1.0], 0)]) == search([(0, None, 0)]) == []


def plain_negatives(rows):
    kept = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in usable(rows) if i is not None and label is not None]
    result = []
    for a, x, label in kept:
        if a % 100:
            continue
        scored = sorted((-int(x @ y), i, other) for i, y, other in kept if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            result += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(hard, 1)]
    return sorted(result)


def test_hard_negatives_equal_full_comparison(spark, made, monkeypatch):
    monkeypatch.setattr(negatives_module, "SAMPLE", 200)
    got = sorted(tuple(r) for r in hard_negatives(rows_of(spark, made), F.col("vec_id") % 100 == 0).collect())
    assert got == plain_negatives(made)
    assert hard_negatives(rows_of(spark, [(0, None, 1), (1, [1.0], None)]), F.lit(True)).collect() == []


def test_tree_leaves_out_siblings_but_no_match():
    random = np.random.default_rng(3)
    points = (random.normal(size=(2000, 6)) * 20 + random.integers(0, 8, (2000, 1)) * 100).astype(int)
    tree = SplitTree.grow(points[:500], float((points**2).sum(axis=1).max()))
    leaf, tree.near, tree.far = tree.place(points)
    scores = points[:50] @ points.T
    low, high = np.quantile(scores, [0.97, 0.99], axis=1).astype(int)
    reached = tree.reached(points[:50], low, high)
    inside = (scores >= low[:, None]) & (scores <= high[:, None])
    assert all(reached[i, leaf[j]] for i, j in zip(*np.nonzero(inside)))
    assert reached[:, np.unique(leaf)].mean() < 0.7

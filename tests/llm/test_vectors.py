"""Search and whitening of made-up vectors against plain numpy, odd rows included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import vector_search, whitening

VECTORS = "vec_id long, embedding array<float>, id string, score double, rank int"


def _table(spark, vectors, ids=None):
    ids = ids or range(len(vectors))
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 0.5, 7)
                                  for i, v in zip(ids, vectors)], VECTORS).repartition(5)


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(900, 12)) * np.linspace(3, 0.5, 12)).astype(np.float32).tolist()
    rows[10:40] = [rows[10]] * 30  # ties
    return rows + [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, rows[3][:5], []]


def _usable(vectors):
    kept = {i: v for i, v in enumerate(vectors) if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    whole = np.zeros((len(kept), 12), np.int64)
    for row, v in zip(whole, kept.values()):
        row[:len(v)] = np.floor(np.array(v, np.float32).astype(float) * 1024)
    return list(kept), whole


@pytest.mark.parametrize("block_bytes", [300, 10**7])
def test_search_equals_brute_force(spark, made_up, block_bytes, monkeypatch):
    monkeypatch.setattr(vector_search, "MERGED_LISTS", 2)
    ids, whole = _usable(made_up)
    scores = whole @ whole.T
    expected = []
    for q, query in enumerate(ids):
        if query % 50 == 0:
            best = sorted((-int(s), i) for s, i in zip(scores[q], ids) if i != query)[:7]
            expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = vector_search.search(_table(spark, made_up), F.col("id") % 50 == 0, 7, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_on_few_rows(spark):
    few = _table(spark, [[1, 0], [2, 0], [2, 0], [9, 9], [9, 9], [1e17, 0], None], [0, 1, 1, 2, None, 3, 4])
    rows = vector_search.search(few.where("vec_id < 3 or vec_id is null"), F.col("id") == 0, 10).collect()
    unit = 1024 * 1024
    assert sorted(map(tuple, rows)) == [(0, 1, 2, 9 * unit), (0, 2, 1, 2 * unit), (0, 3, 1, 2 * unit)]
    assert vector_search.search(few, F.col("id") == 3).orderBy("rank").first().score == 2**63 - 1
    assert vector_search.search(few.limit(0), F.lit(True)).count() == 0
    assert vector_search.search(few.where("vec_id = 0"), F.lit(True)).count() == 0


def test_components_equal_numpys():
    rng = np.random.default_rng(5)
    for size in (1, 2, 7, 64):
        x = rng.normal(size=(3 * size, size))
        values, axes = whitening.principal_components(x.T @ x, 8)
        theirs, vectors = np.linalg.eigh(x.T @ x)
        assert np.allclose(values, theirs[::-1][:8], rtol=1e-12)
        assert np.allclose(np.abs(np.sum(axes * vectors[:, ::-1][:, :8], 0)), 1, rtol=1e-12)
    equal, axes = whitening.principal_components(np.diag([2.0, 2.0, 2.0, 1.0]), 3)
    assert np.allclose(equal, 2) and np.allclose(axes.T @ axes, np.eye(3))


def test_whitening_equals_numpy(spark, made_up):
    ids, whole = _usable(made_up)
    whole = whole + 100_000
    n, sums = len(whole), whole.sum(0)
    values, vectors = np.linalg.eigh(np.cov(whole.T.astype(float), bias=True))
    rows = whitening.whiten(_table(spark, made_up)).collect()
    assert len(rows) == 8 * n and {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9
    place = {i: k for k, i in enumerate(ids)}
    for r in rows:
        x, axis, value = whole[place[r.vec_id]], vectors[:, -r.component], values[-r.component]
        assert r.deviation == ((n * x - sums)**2).sum()
        assert abs(r.whitened) == pytest.approx(abs((x - sums / n) @ axis) / value**0.5, abs=1e-8)
        assert r.explained == pytest.approx(value / values.sum())
    first = [r.whitened for r in rows if r.component == 1]
    assert np.mean(first) == pytest.approx(0, abs=1e-9) and np.var(first) == pytest.approx(1)


def test_whitening_without_variance(spark):
    assert whitening.whiten(_table(spark, [None, [None]])).count() == 0
    assert whitening.whiten(_table(spark, [[1, 2], [1, 2]])).count() == 0
    assert whitening.whiten(_table(spark, [[], []])).count() == 0
    rows = whitening.whiten(_table(spark, [[1, 5], [3, 5], [3, 5]], [7, None, None])).collect()
    assert {r.component for r in rows} == {1} and len(rows) == 3 and rows[0].explained == 1

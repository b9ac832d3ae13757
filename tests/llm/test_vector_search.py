"""Nearest neighbours against brute force: recall, exact scores, ties and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from edgeforge.llm import vector_search
from edgeforge.llm.vector_search import balanced_parts, neighbour_graph, search

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(ids, vectors, queries, k):
    scores = vectors.astype(float) @ vectors.astype(float).T
    return {ids[q]: [ids[j] for j in sorted((j for j in range(len(ids)) if j != q), key=lambda j: (-scores[q, j], ids[j]))[:k]] for q in queries}


def test_recall_and_order(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 24)) * 2
    vectors = (centres[rng.integers(0, 12, 3000)] + rng.standard_normal((3000, 24))).astype(np.float32)
    vectors[1000:1400] = vectors[1000]  # one vector many times
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    rows = search(df, F.col("vec_id") % 20 == 0, k=10, parts=8, sample_rows=1500).collect()
    want = brute(range(3000), vectors, range(0, 3000, 20), 10)
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
        exact = float(np.dot(vectors[r.query_id].astype(float), vectors[r.vec_id].astype(float)))
        assert abs(r.score - exact) < 1e-9
    assert set(got) == set(want) and all(len(v) == 10 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9
    nearness = {(r.query_id, r.vec_id): -r.score for r in rows}
    assert all(found == sorted(found, key=lambda v: (nearness[q, v], v)) for q, found in got.items())


def test_parts_are_balanced():
    rng = np.random.default_rng(1)
    sizes = np.bincount(balanced_parts(neighbour_graph(rng.standard_normal((1000, 8)), 8), 8))
    assert sizes.sum() == 1000 and sizes.max() - sizes.min() <= 3


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], None), (1, [0.5, 0.5], None), (2, None, None), (3, [0.0, 0.0], None), (4, [float("nan"), 1.0], None),
            (5, [1.0, None], None), (6, [float("inf"), 1.0], None), (7, [0.5, -9.0], None), (None, [1.0, 1.0], None), (20, [0.0, 1.0], None), (40, [], None)]
    found = search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: (r.query_id, r["rank"]))] == [
        (0, 1, 1, 0.5), (0, 2, 7, 0.5), (0, 3, 20, 0.0), (20, 1, 1, 0.5), (20, 2, 0, 0.0), (20, 3, 7, -9.0)]
    assert search(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0


def test_large_parts_are_cut_again(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((300, 16)) * 3
    vectors = (centres[rng.integers(0, 300, 12000)] + rng.standard_normal((12000, 16)) * 0.5).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA).repartition(4).checkpoint()
    trees = []
    fit = vector_search.fit_routers
    monkeypatch.setattr(vector_search, "fit_routers", lambda *a, **b: trees.append(fit(*a, **b)) or trees[-1])
    got = {}
    for r in search(df, F.col("vec_id") % 20 == 0, k=10, parts=8, part_rows=400, sample_rows=1500).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    queries = range(0, 12000, 20)
    scores = vectors[::20].astype(float) @ vectors.astype(float).T
    scores[np.arange(len(queries)), list(queries)] = -np.inf
    want = np.argsort(-scores, axis=1)[:, :10]
    assert all(len(got[q]) == 10 for q in queries)
    assert np.mean([len(got[q] & set(w.tolist())) / 10 for q, w in zip(queries, want)]) >= 0.9
    assert len(trees[0].nodes) > 1
    met = len(trees[0].reached(vectors[::20].astype(float))[0]) / len(queries)
    leaves = len(set(trees[0].reached(vectors.astype(float), home=True)[1].tolist()))
    assert leaves > 16 and met < leaves / 3  # a query meets a small share of the parts


def test_every_query_gets_its_full_count(spark):
    """Queries far from all others still get ``k`` neighbours, and vectors of another length take no part."""
    rng = np.random.default_rng(2)
    rows = [(i, [100.0, float(i)] if i < 3 else (-rng.random(2) - 1).tolist(), "x") for i in range(400)]
    found = search(spark.createDataFrame([*rows, (1000, [1.0, 2.0, 3.0], "x")], SCHEMA), F.col("vec_id") % 20 == 0, sample_rows=200).collect()
    counts = {q: sum(r.query_id == q for r in found) for q in range(0, 400, 20)}
    assert set(counts.values()) == {20} and all(r.query_id != 1000 for r in found)

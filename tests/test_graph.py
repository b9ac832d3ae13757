"""Graph algorithms against plain-Python brute force on small graphs."""

from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeforge.operators import graph as gr
from edgeforge.operators import sketches as sk
from edgeforge.plans import jobs

# A made-up graph: two components, a self-pair, repeated and reversed edges,
# a triangle-rich core and a pendant path.
EDGES = [(1, 2), (2, 1), (1, 3), (2, 3), (3, 4), (4, 5), (5, 6), (4, 6), (3, 5), (7, 7), (8, 9), (9, 10),
         (1, 2), (2, 4), (1, 4), (11, 12), (12, 13), (13, 11), (13, 14)]


def adjacency(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a]
        adj[b]
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def components(adj):
    comp = {}
    for v in sorted(adj):
        if v in comp:
            continue
        seen, q = {v}, deque([v])
        while q:
            u = q.popleft()
            for w in adj[u]:
                if w not in seen:
                    seen.add(w)
                    q.append(w)
        for u in seen:
            comp[u] = min(seen)
    return comp


def cores(adj):
    deg = {v: len(n) for v, n in adj.items()}
    core, left = {}, set(adj)
    k = 0
    while left:
        v = min(left, key=lambda x: deg[x])
        k = max(k, deg[v])
        core[v] = k
        left.remove(v)
        for w in adj[v]:
            if w in left:
                deg[w] -= 1
    return core


def triangles(adj):
    t = defaultdict(int)
    for a in adj:
        for b in adj[a]:
            for c in adj[b]:
                if a < b < c and c in adj[a]:
                    for v in (a, b, c):
                        t[v] += 1
    return t


def pagerank(adj, d=0.85):
    nodes = [v for v in adj if adj[v]]
    n = len(nodes)
    pr = {v: 1 / n for v in nodes}
    for _ in range(500):
        pr = {v: (1 - d) / n + d * sum(pr[u] / len(adj[u]) for u in adj[v]) for v in nodes}
    return pr


@pytest.fixture(scope="module")
def graph(spark):
    edges = spark.createDataFrame(EDGES, "gene_id_1 long, gene_id_2 long")
    return gr.simple_graph(edges)


def test_components(graph):
    vertices, links = graph
    got = {r.id: r.component for r in gr.connected_components(vertices, links).collect()}
    assert got == components(adjacency(EDGES))


def test_core_numbers(graph):
    vertices, links = graph
    got = {r.id: r.core for r in gr.core_numbers(vertices, links).collect()}
    assert got == cores(adjacency(EDGES))


def test_triangles(graph):
    vertices, links = graph
    adj = adjacency(EDGES)
    want = triangles(adj)
    got = {r.id: (r.triangles, r.neighbours) for r in gr.triangle_counts(vertices, links).collect()}
    assert got == {v: (want.get(v, 0), len(adj[v])) for v in adj}


def test_pagerank(graph):
    _, links = graph
    want = pagerank(adjacency(EDGES))
    got = {r.id: r.pagerank for r in gr.pagerank(links).collect()}
    assert set(got) == set(want)
    assert all(abs(got[v] - want[v]) <= 1e-4 * want[v] for v in want)
    assert abs(sum(got.values()) - 1) < 1e-6


def test_hops(graph):
    _, links = graph
    got = {r.id: r.hops for r in gr.hops_from(links, 1).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2}
    assert gr.hops_from(links, 99).count() == 0


def test_walk_with_restart_sums_to_one(spark, graph):
    _, links = graph
    seeds = spark.createDataFrame([(5,)], "id long")
    got = {r.id: r.score for r in gr.random_walk_with_restart(links, seeds).collect()}
    assert abs(sum(got.values()) - 1) < 1e-6
    assert max(got, key=got.get) == 5


def test_walk_takes_few_rounds(spark, monkeypatch):
    n, rounds, cut = 30, [], gr._cut
    links = spark.createDataFrame([(i, i + 1) for i in range(n - 1)], "src long, dst long")
    monkeypatch.setattr(gr, "_cut", lambda df: rounds.append(df) or cut(df))
    got = {r.id: r.score for r in gr.random_walk_with_restart(links, spark.createDataFrame([(10,), (11,)], "id long")).collect()}
    step = np.eye(n, k=1) + np.eye(n, k=-1)
    want = np.linalg.solve(np.eye(n) - 0.7 * step / step.sum(0), 0.15 * np.isin(np.arange(n), [10, 11]))
    assert len(got) == n and all(abs(got[i] - want[i]) <= 2e-6 * want[i] for i in range(n))
    assert len(rounds) < 45


def test_label_propagation_stays_within_components(graph):
    vertices, links = graph
    labels = {r.id: r.label for r in gr.label_propagation(vertices, links).collect()}
    comp = components(adjacency(EDGES))
    for a in labels:
        for b in labels:
            if labels[a] == labels[b]:
                assert comp[a] == comp[b]


def test_similar_neighbourhoods_exact_and_complete(spark):
    # Made-up neighbour sets: 10 and 11 share 4 of 5, 12 shares 2 of 6 with 10.
    arcs = [(10, x) for x in (1, 2, 3, 4, 5)] + [(11, x) for x in (1, 2, 3, 4)] + [(12, x) for x in (1, 2, 6, 7)]
    links = spark.createDataFrame([(min(a, b), max(a, b)) for a, b in arcs], "src long, dst long")
    got = {(r.a, r.b): r.jaccard for r in sk.similar_neighbourhoods(links).collect()}
    # 1 and 2 both neighbour exactly {10, 11, 12}.
    assert got == {(10, 11): 0.8, (1, 2): 1.0}


def test_graph_jobs_on_tables(spark, small_dir):
    edges = jobs.gene_gene_edges(spark, small_dir).collect()
    adj = adjacency([(r.gene_id_1, r.gene_id_2) for r in edges])
    comp = components(adj)
    got = {r.gene_id: (r.component_id, r.component_size) for r in jobs.interaction_components(spark, small_dir).collect()}
    sizes = defaultdict(int)
    for v in comp.values():
        sizes[v] += 1
    assert got == {v: (c, sizes[c]) for v, c in comp.items()}
    assert {r.gene_id: r.core_number for r in jobs.gene_core_numbers(spark, small_dir).collect()} == cores(adj)
    tri = triangles(adj)
    assert {r.gene_id: r.triangles for r in jobs.gene_triangles(spark, small_dir).collect()} == {v: tri.get(v, 0) for v in adj}
    want = pagerank(adj)
    got_pr = {r.gene_id: r.pagerank for r in jobs.gene_pagerank(spark, small_dir).collect()}
    assert set(got_pr) == set(want) and all(abs(got_pr[v] - want[v]) <= 1e-4 * want[v] for v in want)


def test_peeling_proves_core_numbers(spark, small_dir):
    rows = jobs.gene_core_numbers_sql(spark, small_dir).collect()
    cores = {r.gene_id: r.core_number for r in jobs.gene_core_numbers(spark, small_dir).collect()}
    assert {r.gene_id: r.core_number for r in rows} == cores
    assert all(r.core_neighbours >= r.core_number >= r.later_neighbours for r in rows)
    ordered = sorted(rows, key=lambda r: r.peel_round)
    assert all(a.core_number <= b.core_number for a, b in zip(ordered, ordered[1:]))
    assert {r.peel_round for r in rows} == set(range(1, ordered[-1].peel_round + 1))


def test_size_estimates_stay_small_over_many_rounds(spark):
    links = spark.range(59).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    cores = gr.core_numbers(spark.range(60), links)
    assert int(str(cores._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1e12
    assert {r.core for r in cores.collect()} == {1}


def test_cores_are_peeled_side_by_side(spark, monkeypatch):
    stored, cut = [], gr._cut
    monkeypatch.setattr(gr, "_cut", lambda df: stored.append(df) or cut(df))
    # Separate groups of 2 to 20 vertices, all linked: each has a core number of its own.
    links = [(100 * n + a, 100 * n + b) for n in range(2, 21) for a in range(n) for b in range(a + 1, n)]
    vertices, links = gr.simple_graph(spark.createDataFrame(links, "gene_id_1 long, gene_id_2 long"))
    rows = gr.peeling(vertices, links).collect()
    assert {(r.id, r.core, r.round) for r in rows} == {(100 * n + a, n - 1, n - 1) for n in range(2, 21) for a in range(n)}
    assert len(stored) < 10


def test_many_scores_meet_arcs_that_stay(spark, monkeypatch):
    links = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 4), (4, 5)], "src long, dst long")
    few = {r.id: r.pagerank for r in gr.pagerank(links).collect()}
    rounds, cut = [], gr._cut
    monkeypatch.setattr(gr, "SMALL", 0)
    monkeypatch.setattr(gr, "_cut", lambda df: rounds.append(df._jdf.queryExecution().optimizedPlan().toString()) or cut(df))
    many = {r.id: r.pagerank for r in gr.pagerank(links).collect()}
    assert set(many) == set(few) and all(abs(many[k] - few[k]) < 1e-6 for k in few)
    assert len(rounds) > 3 and all("InMemoryRelation" in plan for plan in rounds[2:])

"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is linked into a neighbour graph, which is cut
into parts of equal size that break few links. A small softmax classifier then
learns which part a vector belongs to. Every vector is stored in its most
probable part; a query visits the parts that the classifier finds most
probable for it and ranks all vectors there by their exact inner product. How
many parts it has to visit for the recall asked for depends on how clustered
the vectors are, and is measured on the sample.

Parts that hold too many vectors are cut again in the same way, each with a
sample and a classifier of its own, so a query on clustered vectors meets about
as many of them in a large table as in a small one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

# Vectors and queries that meet in one task, and queries that it compares at once.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
STEP_QUERIES = 512

ROOT = 1
ROUTER_BYTES = 64 << 20  # all classifiers together, as every task holds them; larger parts then stay whole


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all of them zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """For each row the rows with the largest inner products, itself excluded."""
    k = min(neighbours, len(vectors) - 1)
    found = []
    for at in range(0, len(vectors), 128):
        scores = vectors[at:at + 128] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else np.empty((len(scores), 0), int))
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, seed: int = 1) -> np.ndarray:
    """A part for each vertex of a neighbour graph: equal sizes, few links between them.

    Halves the graph again and again along its smoothest uneven signal (the
    second eigenvector of the random walk on it, found by power iteration),
    splitting at the median. ``parts`` is a power of two.
    """
    label = np.zeros(len(graph), int)
    rng = np.random.default_rng(seed)
    source, target = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    for _ in range(parts.bit_length() - 1):
        inside = label[source] == label[target]
        s, t = source[inside], target[inside]
        degree = np.bincount(s, minlength=len(graph)) + 1.0
        mass = np.bincount(label, degree)
        signal = rng.standard_normal(len(graph))
        for _ in range(60):
            signal -= (np.bincount(label, signal * degree) / mass)[label]
            signal = (np.bincount(s, signal[t], len(graph)) + signal) / degree + signal
            signal /= np.sqrt(np.bincount(label, signal ** 2) + 1e-300)[label]
        order = np.lexsort((signal, label))
        sizes = np.bincount(label)
        rank = np.empty(len(graph), int)
        rank[order] = np.arange(len(graph)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        label = 2 * label + (rank >= (sizes[label] + 1) // 2)
    return label


@dataclass(frozen=True)
class Router:
    """A softmax classifier from vectors to parts, and how many of them a query visits."""

    weights: np.ndarray
    visits: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return _extended(vectors) @ self.weights

    def best(self, vectors: np.ndarray) -> np.ndarray:
        """All parts for each vector, the most probable first."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")


@dataclass(frozen=True)
class Routers:
    """A tree of routers. Part ``i`` of node ``n`` is node ``n * parts + i``; nodes without a router hold vectors."""

    parts: int
    nodes: dict[int, Router]

    def reached(self, vectors: np.ndarray, *, home: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors`` and the parts that they visit, or only the one part where each is stored."""
        row, node = np.arange(len(vectors)), np.full(len(vectors), ROOT)
        rows, nodes = [row[:0]], [node[:0]]
        while len(row):
            order = np.argsort(node, kind="stable")
            below = []
            for here in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
                at = int(node[here[0]])
                if at not in self.nodes:
                    rows.append(row[here])
                    nodes.append(node[here])
                    continue
                router = self.nodes[at]
                best = router.best(vectors[row[here]])[:, :1 if home else router.visits]
                below.append((np.repeat(row[here], best.shape[1]), at * self.parts + best.ravel()))
            row, node = (np.concatenate(x) for x in zip(*below)) if below else (row[:0], node[:0])
        return np.concatenate(rows), np.concatenate(nodes)


def _extended(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with the logarithm of their length and a constant."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([vectors / length, np.log(length), np.ones_like(length)])


def fit_router(sample: np.ndarray, parts: int, recall: float, *, neighbours: int = 20, steps: int = 400,
               rate: float = 0.5) -> Router:
    """Partitions the sample's neighbour graph and learns to predict where a vector's neighbours lie.

    A query will visit as many parts as it takes to meet the share ``recall``
    of the sample's own neighbours. Within all rows the nearest lie closer, so
    they are found at least as often. A sample too small to cut is one part.
    """
    if len(sample) < 2 * parts:
        width = sample.shape[1] if sample.ndim == 2 else 0
        return Router(np.zeros((width + 2, 1)))
    graph = neighbour_graph(sample, neighbours)
    label = balanced_parts(graph, parts)
    # The target of a vector: the parts of its neighbours and its own.
    target = np.zeros((len(sample), parts))
    for column in (*graph.T, np.arange(len(sample))):
        target[np.arange(len(sample)), label[column]] += 1 / (graph.shape[1] + 1)
    x, w = _extended(sample), np.zeros((sample.shape[1] + 2, parts))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        logits = x @ w
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        gradient = x.T @ (p - target) / len(x) + 1e-5 * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        w -= rate * (1 - step / (steps + 1)) * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    order = Router(w).best(sample)
    place = np.argsort(order, axis=1)  # of each part among those a vector visits
    met = np.bincount(np.take_along_axis(place, order[:, 0][graph], axis=1).ravel(), minlength=parts).cumsum() / graph.size
    return Router(w, int(np.searchsorted(met, recall)) + 1)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of a block of vectors, other than itself; ties go to smaller ids.

    A fast matrix product finds what can be among the nearest; those products
    are then summed component by component, so equal vectors score equal.
    """
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > k:
        limit = -np.partition(-rough, k - 1, axis=1)[:, k - 1]
        slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
        q, v = np.nonzero((rough >= (limit - slack)[:, None]) & np.isfinite(rough))
    else:
        q, v = np.nonzero(np.isfinite(rough))
    score = np.zeros(len(q))
    for d in range(queries.shape[1]):
        score += queries[q, d] * vectors[v, d]
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    keep = place < k
    return pd.DataFrame({"query_id": query_ids[q[keep]], "vec_id": ids[v[keep]], "score": score[keep]})


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def fit_routers(vectors: DataFrame, rows: int, width: int, *, parts: int, part_rows: int, recall: float, sample_rows: int) -> Routers:
    """Cuts ``vectors`` (one column, ``vector``), and then every part of more than ``part_rows`` rows, into ``parts`` parts.

    Each classifier is fitted in a task of its own on about ``sample_rows`` rows.
    """
    depth = 1 + max(0, math.ceil(math.log(max(rows, 1) / (part_rows * parts), parts)))
    most = max(1, ROUTER_BYTES // (8 * parts * (width + 2)))
    routers, sizes = Routers(parts, {}), {ROOT: rows}

    def fit(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        router = fit_router(_matrix(sample["vector"]), parts, recall ** (1 / depth))
        return pd.DataFrame({"part": [key[0]], "visits": [router.visits], "weights": [router.weights.tobytes()]})

    for _ in range(depth):
        large = sorted((part for part, size in sizes.items() if part == ROOT or size > part_rows), key=lambda p: (-sizes[p], p))
        large = large[:most - len(routers.nodes)]
        if not large:
            break
        shares = F.broadcast(vectors.sparkSession.createDataFrame(
            [(part, sample_rows / max(sizes[part], 1)) for part in large], "part long, share double"))
        sample = vectors.withColumn("part", stored_in(routers)("vector")).join(shares, "part").where(F.rand(1) < F.col("share"))
        fitted = sample.groupBy("part").applyInPandas(fit, "part long, visits int, weights binary").collect()
        routers = Routers(parts, routers.nodes | {
            r.part: Router(np.frombuffer(r.weights).reshape(width + 2, -1), r.visits) for r in fitted})
        if len(routers.nodes) < most and depth > 1:
            sizes = {r.part: r["count"] for r in vectors.groupBy(stored_in(routers)("vector").alias("part")).count().collect()
                     if r.part not in routers.nodes}
        else:
            break
    return routers


def stored_in(routers: Routers):
    """A function from a vector column to the part where each vector is stored."""
    @F.pandas_udf("long")
    def part(vector: pd.Series) -> pd.Series:
        row, node = routers.reached(_matrix(vector), home=True)
        return pd.Series(node[np.argsort(row)])
    return part


def search(vectors: DataFrame, is_query: Column, *, k: int = 20, parts: int = 16, part_rows: int = 32768, recall: float = 0.95,
           sample_rows: int = 8192, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for every row where ``is_query``.

    All rows are candidates, whatever part they lie in; only the classifiers are
    fitted on samples, of about ``sample_rows`` rows. Crowded parts (or one
    vector repeated many times) are searched in blocks of a fixed size. A query
    whose parts hold too few rows visits the largest parts too. Rows
    without an id or a usable vector take no part, nor do vectors of another
    length than most have. A repeated id is one row for each of its vectors.
    """
    kind = vectors.schema[vector_col].dataType
    exact = "array<float>" if isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType) else "array<double>"
    good = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast(exact).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    usual = good.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, rows = (usual["width"], usual["count"]) if usual else (0, 0)
    good = good.where(F.size("vector") == width)
    routers = fit_routers(good.select("vector"), rows, width, parts=parts, part_rows=part_rows, recall=recall, sample_rows=sample_rows)
    routed = good.withColumn("part", stored_in(routers)("vector")).checkpoint()
    # One entry for each part; their number is bounded by ROUTER_BYTES.
    held = {r.part: r["count"] for r in routed.groupBy("part").count().collect()}
    largest = sorted(held, key=lambda part: (-held[part], part))

    @F.pandas_udf("array<long>")
    def visited(vector: pd.Series) -> pd.Series:
        row, node = routers.reached(_matrix(vector))
        order = np.argsort(row, kind="stable")
        found = [x.tolist() for x in np.split(node[order], np.flatnonzero(np.diff(row[order])) + 1)]
        for seen in found:
            met, more = sum(held.get(part, 0) for part in seen), iter(largest)
            while met <= k and (part := next(more, None)) is not None:
                if part not in seen:
                    seen.append(part)
                    met += held[part]
        return pd.Series(found)

    asking = routed.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), visited("vector").alias("parts"))
    asking = asking.checkpoint().withColumn("part", F.explode("parts")).drop("parts")
    blocks = lambda rows, size, name: rows.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    # One row for each part.
    sizes = F.broadcast(blocks(routed, BLOCK_VECTORS, "blocks").join(blocks(asking, BLOCK_QUERIES, "query_blocks"), "part").checkpoint())
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    one = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    queries = asking.join(sizes, "part").select(
        "query_id", "query", "part", each("blocks").alias("block"), one("query_id", "query_blocks").alias("query_block"))
    stored = routed.join(sizes, "part").select(
        "vec_id", "vector", "part", one("vec_id", "blocks").alias("block"), each("query_blocks").alias("query_block"))

    def rank(asking: pd.DataFrame, lying: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or lying.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query, query_ids, vector, ids = _matrix(asking["query"]), asking["query_id"].to_numpy(), _matrix(lying["vector"]), lying["vec_id"].to_numpy()
        return pd.concat([nearest(query[at:at + STEP_QUERIES], query_ids[at:at + STEP_QUERIES], vector, ids, k)
                          for at in range(0, len(query), STEP_QUERIES)])

    cell = ["part", "block", "query_block"]
    found = queries.groupBy(*cell).cogroup(stored.groupBy(*cell)).applyInPandas(rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

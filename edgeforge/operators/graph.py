"""Iterative graph algorithms over vertex and edge DataFrames.

The graph is simple and undirected: ``links(src, dst)`` holds each link
once with ``src < dst``. Every algorithm is a loop of joins and grouped
aggregates; every round is written below the session's shared
checkpoint folder, so that long loops neither grow the plan nor lose work
when an executor is lost. Per-vertex work is done with aggregates, which
Spark combines map-side, so a hub vertex's many links never meet in one
task as a list.
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeforge.plans.warehouse import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    """``df`` written below the checkpoint folder and read back, without its lineage.

    A checkpoint would keep the size that Spark guessed for its plan. Over the
    rounds of a loop such guesses multiply, until planning takes longer than the
    work. A written table has a known size.
    """
    path = f"{checkpoint_root(df.sparkSession)}/graph-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SMALL = 500_000  # rows of one or two numbers that every task may hold


def _if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` for a join, sent to every task if its ``rows`` are few, so that the arcs stay where they are."""
    return F.broadcast(df) if rows <= SMALL else df


def simple_graph(edges: DataFrame, a: str = "gene_id_1", b: str = "gene_id_2") -> tuple[DataFrame, DataFrame]:
    """Vertices (ids at either end) and distinct links between distinct ids."""
    vertices = (
        edges.select(F.explode(F.array(F.col(a), F.col(b))).alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    links = (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"))
        .distinct()
    )
    return vertices, links


def both_directions(links: DataFrame) -> DataFrame:
    """Each link as two directed arcs ``(src, dst)``."""
    return links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def degrees(links: DataFrame) -> DataFrame:
    """``(id, degree)`` of every vertex with at least one link."""
    return both_directions(links).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


# -- connected components: large-star / small-star -----------------------------------------

def _large_star(e: DataFrame) -> DataFrame:
    arcs = both_directions(e.select(F.col("x").alias("src"), F.col("y").alias("dst")))
    low = arcs.groupBy("src").agg(F.min("dst").alias("m")).select(
        F.col("src").alias("u"), F.least(F.col("src"), F.col("m")).alias("m")
    )
    out = arcs.where(F.col("dst") > F.col("src")).join(low, arcs["src"] == low["u"])
    return out.select(F.col("dst").alias("x"), F.col("m").alias("y")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    arcs = both_directions(e.select(F.col("x").alias("src"), F.col("y").alias("dst")))
    lower = arcs.where(F.col("dst") < F.col("src"))
    low = lower.groupBy("src").agg(F.min("dst").alias("m")).select(F.col("src").alias("u"), "m")
    moved = lower.join(low, lower["src"] == low["u"]).select(F.col("dst").alias("x"), F.col("m").alias("y"))
    moved = moved.where(F.col("x") != F.col("y"))
    return moved.unionByName(low.select(F.col("u").alias("x"), F.col("m").alias("y"))).distinct()


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, component)`` where the component is its smallest vertex id.

    Alternates the large-star and small-star steps of Kiveris et al.
    (2014), which converge in O(log² n) rounds to one star per component
    centred on its smallest vertex. Isolated vertices are their own
    component.
    """
    e = _cut(links.select(F.col("dst").alias("x"), F.col("src").alias("y")))
    while True:
        nxt = _cut(_small_star(_cut(_large_star(e))))
        j = nxt.join(e, ["x", "y"], "full_outer").select(
            F.count_if(nxt["x"].isNull() | e["x"].isNull()).alias("diff")
        )
        e_done = j.first()["diff"] == 0
        e = nxt
        if e_done:
            break
    roots = e.groupBy("x").agg(F.min("y").alias("component"))
    labelled = vertices.join(roots, vertices["id"] == roots["x"], "left")
    return labelled.select("id", F.coalesce(F.col("component"), F.col("id")).alias("component"))


# -- PageRank and random walk with restart -----------------------------------------------

def _rank_iterations(arcs_w: DataFrame, n_vertices: int, start: DataFrame, damping: float, tol: float) -> DataFrame:
    """``(id, r)`` that solves ``r = base + damping * A r`` on arcs ``(src, dst, w)``.

    ``start(id, base, r)`` has every vertex. On an undirected graph ``A`` has
    real eigenvalues between -1 and 1, so each round's result is pushed further
    along its change by the weights of Chebyshev's method, which needs about the
    square root of the rounds' number that plain repetition does. The result is
    a plain round's, once no score moves in it by more than ``tol``, less what
    later rounds could add to that.
    Scores that are few go to every task. If there are more, the arcs are dealt
    out by source once, and only scores and sums move in a round.
    """
    if n_vertices > SMALL:
        parts = int(arcs_w.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        arcs_w = arcs_w.repartition(parts, "src").persist(StorageLevel.DISK_ONLY)
    state, weight = _cut(start.select("id", "base", "r", F.col("r").alias("before"))), 1.0
    while True:
        ranks = state.where(F.col("r") != 0).select(F.col("id").alias("src"), "r")
        heard = arcs_w.join(_if_small(ranks, n_vertices), "src").groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("w")).alias("s"))
        plain = F.col("base") + damping * F.coalesce("s", F.lit(0.0))
        new = _cut(state.join(heard, "id", "left").select("id", "base", "r", "before", plain.alias("plain")))
        moved = F.abs(F.col("plain") - F.col("r")) / F.greatest(F.abs("r"), F.lit(1e-300))
        delta = new.agg(F.max(moved).alias("d")).first()["d"]
        if delta is None or delta < tol * (1 - damping):
            arcs_w.unpersist()
            return new.select("id", F.col("plain").alias("r"))
        state = new.select("id", "base", (weight * (F.col("plain") - F.col("before")) + F.col("before")).alias("r"), F.col("r").alias("before"))
        weight = 1 / (1 - damping ** 2 * weight / (2 if weight == 1 else 4))


def _weighted_arcs(links: DataFrame) -> tuple[DataFrame, int]:
    """Arcs weighted by 1/out-degree, stored in ranges of (target, source).

    A hub's arcs spread over as many partitions as they fill; each adds up
    its share before the shuffle, so a round moves about one row per target
    and partition.
    """
    arcs = both_directions(links)
    deg = degrees(links)
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    weighted = arcs.join(deg, arcs["src"] == deg["id"]).select("src", "dst", (1.0 / F.col("degree")).alias("w"))
    arcs_w = _cut(weighted.repartitionByRange(parts, "dst", "src"))
    n = arcs_w.select("src").distinct().count()
    return arcs_w, n


def pagerank(links: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """``(id, pagerank)`` on the undirected graph; scores sum to 1.

    Only vertices with at least one link take part, so there are no
    dangling vertices and ``PR = (1-d)/N + d * sum PR(u)/deg(u)`` has a
    unique solution. Iteration stops once no score moves by more than
    ``tol`` (relative) in a round.
    """
    arcs_w, n = _weighted_arcs(links)
    start = arcs_w.select(F.col("src").alias("id")).distinct().select(
        "id", F.lit((1.0 - damping) / max(n, 1)).alias("base"), F.lit(1.0 / max(n, 1)).alias("r"))
    ranks = _rank_iterations(arcs_w, n, start, damping, tol)
    return ranks.select("id", F.col("r").alias("pagerank"))


def random_walk_with_restart(links: DataFrame, seeds: DataFrame, restart: float = 0.3,
                             tol: float = 1e-6) -> DataFrame:
    """Stationary visit probabilities of a walk that jumps back to ``seeds(id)``.

    ``p = restart * s + (1 - restart) * sum p(u)/deg(u)`` where ``s`` is
    uniform over the seeds that have links. Returns ``(id, score)`` for
    every vertex with a link; scores sum to 1.
    """
    arcs_w, n = _weighted_arcs(links)
    linked = arcs_w.select(F.col("src").alias("id")).distinct()
    seeds_in = _cut(seeds.select("id").distinct().join(linked, "id"))
    k = seeds_in.count()
    if k == 0:
        return linked.select("id", F.lit(0.0).alias("score")).where(F.lit(False))
    # Start from the seeds: vertices the walk cannot reach stay exactly 0.
    share = F.coalesce(F.col("share"), F.lit(0.0))
    start = linked.join(seeds_in.withColumn("share", F.lit(1.0 / k)), "id", "left").select(
        "id", (restart * share).alias("base"), share.alias("r"))
    return _rank_iterations(arcs_w, n, start, 1.0 - restart, tol).select("id", F.col("r").alias("score"))


# -- breadth-first hops ---------------------------------------------------------------------

def hops_from(links: DataFrame, seed: int) -> DataFrame:
    """``(id, hops)`` of every vertex reachable from ``seed`` (0 for the seed)."""
    arcs = both_directions(links)
    start = arcs.where(F.col("src") == seed).select(F.col("src").alias("id")).distinct()
    visited = _cut(start.select("id", F.lit(0).cast("long").alias("hops")))
    frontier = visited.select("id")
    for k in count(1):
        nxt = (
            frontier.join(arcs, frontier["id"] == arcs["src"])
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(visited.select("id"), "id", "left_anti")
        )
        nxt = _cut(nxt.select("id", F.lit(k).cast("long").alias("hops")))
        if nxt.isEmpty():
            break
        visited = _cut(visited.unionByName(nxt))
        frontier = nxt.select("id")
    return visited


# -- k-core numbers -------------------------------------------------------------------------

def _core_estimates(arcs: DataFrame) -> DataFrame:
    """``(id, core)`` of every vertex with a link.

    Each vertex starts at its degree and repeatedly lowers its estimate to
    the h-index of its neighbours' estimates (Montresor et al., 2013);
    the fixed point is the core number. The h-index is taken from counts
    per neighbour estimate, never from a list of neighbours. A round only
    counts anew where a neighbour fell below the vertex's own estimate, which
    soon are few, so all rounds together move little more than the first ones.
    """
    degree = arcs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("core"))
    est = _cut(degree.select("id", "core", F.lit(None).cast("long").alias("old")))
    n = fallen = est.count()
    h_index = F.aggregate(
        F.array_sort(F.collect_list(F.struct((-F.col("e")).alias("minus"), "c"))),
        F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("h")),
        lambda a, x: F.struct((a["seen"] + x["c"]).alias("seen"), F.greatest(a["h"], F.least(-x["minus"], a["seen"] + x["c"])).alias("h")),
        lambda a: a["h"])
    while fallen:
        now = _if_small(est.select(F.col("id").alias("dst"), F.col("core").alias("e")), n)
        own = est.select(F.col("id").alias("src"), F.col("core").alias("own"))
        if fallen < n:
            fell = est.where(F.col("core") < F.col("old")).select(F.col("id").alias("dst"), F.col("core").alias("e"), "old")
            heard = arcs.join(_if_small(fell, fallen), "dst").groupBy("src").agg(F.min("e").alias("to"), F.max("old").alias("from"))
            own = _cut(heard.join(own, "src").where((F.col("to") < F.col("own")) & (F.col("own") <= F.col("from"))).select("src", "own"))
        asked = own.count() if fallen < n else n
        counts = arcs.join(_if_small(own, asked), "src").join(now, "dst") \
            .groupBy("src", F.least("e", "own").alias("e")).agg(F.count(F.lit(1)).alias("c"))
        h = counts.groupBy(F.col("src").alias("id")).agg(h_index.alias("h"))
        est = _cut(est.join(_if_small(h, asked), "id", "left").select(
            "id", F.least("core", "h").alias("core"), F.col("core").alias("old")))
        fallen = est.where(F.col("core") < F.col("old")).count()
    return est.select("id", "core")


def core_numbers(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, core)``: the largest k whose k-core holds the vertex (0 without links)."""
    est = _core_estimates(_cut(both_directions(links)))
    out = vertices.join(est, "id", "left")
    return out.select("id", F.coalesce(F.col("core"), F.lit(0)).cast("long").alias("core"))


def peeling(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, core, round, core_neighbours, later_neighbours)``: core numbers with what proves them.

    From k = 0 on, each round removes at once all vertices with at most k
    remaining neighbours; k grows when there is none. ``core`` is k at a vertex's
    removal and ``round`` the number of its round, from 1. ``core_neighbours``
    have no lower core number and ``later_neighbours`` no earlier round. The
    former are at least ``core`` many, so the vertex lies in that core; the
    latter at most, so it lies in none beyond it.

    The rounds of one k only depend on which vertices have that core number or
    a higher one. So once the core numbers are known, the vertices of every k
    are removed side by side, and the rounds are numbered through afterwards.
    """
    arcs = _cut(both_directions(links))
    est = _core_estimates(arcs)
    n = est.count()
    ends = arcs.join(_if_small(est.withColumnRenamed("id", "src"), n), "src").join(
        _if_small(est.select(F.col("id").alias("dst"), F.col("core").alias("theirs")), n), "dst")
    beside = _cut(ends.where(F.col("theirs") == F.col("core")).select("src", "dst"))
    counts = ends.groupBy(F.col("src").alias("id")).agg(
        F.count_if(F.col("theirs") > F.col("core")).alias("above"), F.count_if(F.col("theirs") == F.col("core")).alias("equal"))
    left = vertices.join(est, "id", "left").join(counts, "id", "left").fillna(0, ["core", "above", "equal"]).select(
        "id", "core", "above", (F.col("above") + F.col("equal")).alias("core_neighbours"), F.col("equal").alias("left"))
    free = F.col("above") + F.col("left") <= F.col("core")
    removed = []
    for step in count(1):
        left = _cut(left)
        gone = left.where(free)
        going = gone.count()
        if not going:
            break
        removed.append(gone.select("id", "core", F.lit(step).cast("long").alias("step"), "core_neighbours",
                                   (F.col("above") + F.col("left")).alias("later_neighbours")))
        if len(removed) == 32:  # so that the plan stays short
            removed = [_cut(reduce(DataFrame.unionByName, removed))]
        lost = beside.join(_if_small(gone.select(F.col("id").alias("dst")), going), "dst") \
            .groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("lost"))
        left = left.where(~free).join(lost, "id", "left").withColumn("left", F.col("left") - F.coalesce("lost", F.lit(0))).drop("lost")
    if not removed:
        return vertices.select("id", *[F.lit(0).cast("long").alias(c) for c in ("core", "round", "core_neighbours", "later_neighbours")])
    peeled = _cut(reduce(DataFrame.unionByName, removed))
    # One row for each core number, of which there are at most about sqrt(2m).
    steps = peeled.groupBy("core").agg(F.max("step").alias("steps"))
    before = steps.select("core", (F.sum("steps").over(Window.orderBy("core")) - F.col("steps")).alias("before"))
    return peeled.join(F.broadcast(before), "core").select(
        "id", "core", (F.col("before") + F.col("step")).alias("round"), "core_neighbours", "later_neighbours")


# -- triangles ----------------------------------------------------------------------------

def triangle_counts(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, triangles, neighbours)`` for every vertex.

    Links are oriented from the lower to the higher (degree, id) end, so
    every vertex has at most about sqrt(2m) outgoing arcs. A triangle is a
    path a→b→c closed by the arc a→c, found once at its lowest vertex.
    """
    deg = degrees(links)
    d1 = deg.select(F.col("id").alias("src"), F.col("degree").alias("d_src"))
    d2 = deg.select(F.col("id").alias("dst"), F.col("degree").alias("d_dst"))
    ranked = links.join(d1, "src").join(d2, "dst")
    forward = F.struct("d_src", "src") < F.struct("d_dst", "dst")
    oriented = _cut(
        ranked.select(
            F.when(forward, F.col("src")).otherwise(F.col("dst")).alias("lo"),
            F.when(forward, F.col("dst")).otherwise(F.col("src")).alias("hi"),
        )
    )
    first = oriented.select(F.col("lo").alias("a"), F.col("hi").alias("b"))
    second = oriented.select(F.col("lo").alias("b"), F.col("hi").alias("c"))
    paths = first.join(second, "b")
    closing = oriented.select(F.col("lo").alias("a"), F.col("hi").alias("c"))
    tri = paths.join(closing, ["a", "c"], "left_semi")
    per = tri.select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    out = vertices.join(per, "id", "left").join(deg, "id", "left")
    return out.select(
        "id",
        F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles"),
        F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("neighbours"),
    )


# -- label propagation -----------------------------------------------------------------------

def label_propagation(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, label)`` after synchronous label propagation.

    Each round a vertex takes the label held by most of its neighbours and
    itself, ties going to the smallest label. Rounds go on until the labels
    stay as they are or only swap back and forth, which such votes end in;
    a vertex that swaps takes the smaller of its two labels. Counting is per
    (vertex, label), a map-side-combined aggregate.
    """
    arcs = _cut(both_directions(links))
    labels = _cut(vertices.select("id", F.col("id").alias("label")))
    before = None
    while True:
        votes = arcs.join(labels.select(F.col("id").alias("dst"), "label"), "dst").select(
            F.col("src").alias("id"), "label"
        )
        votes = votes.unionByName(labels.select("id", "label"))
        counts = votes.groupBy("id", "label").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("label"))).alias("b"))
        new = _cut(best.select("id", F.col("b.label").alias("label")))
        if _same_labels(new, labels):
            return new
        if before is not None and _same_labels(new, before):
            other = labels.withColumnRenamed("label", "other")
            return new.join(other, "id").select("id", F.least("label", "other").alias("label"))
        before, labels = labels, new


def _same_labels(a: DataFrame, b: DataFrame) -> bool:
    return a.join(b.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old")).isEmpty()

"""Approximate summaries: distinct counts, quantiles and set similarity.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna aggregate; both merge partial sketches map-side, so no
group's values are ever gathered in one place. Similar neighbour sets
are found with banded MinHash signatures: only sets that agree on a whole
band meet in the candidate join, and every candidate's Jaccard index is
then computed exactly from the neighbour lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeforge.operators.graph import both_directions

BITMAP_WORDS = 4  # of 64 bits each: bitmaps tell sets of up to some 300 members apart


def approx_distinct(df: DataFrame, keys: Sequence[str], value: Column, out: str, rsd: float) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per group (relative std ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, key: str, value: str, probs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group, values whose rank is within ``1/accuracy`` of each probability.

    Returned values are members of the group's value set.
    """
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(key).agg(q.alias("_q"))
    return agg.select(key, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def daily_partner_sketches(edges: DataFrame, log_size: int = 14) -> DataFrame:
    """``(day, id, partners)``: a sketch of the distinct partners that each id has on each day.

    ``edges`` has ``(day, a, b)``. Sketches merge, so a period's partners are
    counted from those of its days. With 2**14 places the standard error is
    0.8%; sets of up to some hundred are all but exact. An id joined to itself
    only has an empty sketch.
    """
    ends = edges.select("day", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("end"))
    partner = F.when(F.col("end.a") != F.col("end.b"), F.col("end.b"))
    return ends.groupBy("day", F.col("end.a").alias("id")).agg(F.hll_sketch_agg(partner, log_size).alias("partners"))


def partners_in_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """``(first_day, last_day, id, partners_estimate)`` for each period and id with an edge in it.

    ``periods`` has ``(first_day, last_day)``, both included; periods may overlap.
    """
    days = periods.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return sketches.join(days, "day").groupBy("first_day", "last_day", "id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("partners")).cast("double").alias("partners_estimate"))


def candidate_pairs(neighbours: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """Pairs ``(a, b, deg_a, deg_b)`` that agree on a band and whose bitmaps allow the threshold.

    ``neighbours`` has ``(src, deg, dst)``.
    """
    n_hash = bands * rows
    sig = neighbours.withColumn("bit", F.pmod(F.xxhash64("dst", F.lit(-1)), F.lit(64 * BITMAP_WORDS)).cast("int")).groupBy("src", "deg").agg(
        *[F.min(F.xxhash64(F.col("dst"), F.lit(i))).alias(f"h{i}") for i in range(n_hash)],
        *[F.expr(f"bit_or(if(shiftright(bit, 6) = {i}, shiftleft(1L, bit % 64), 0L))").alias(f"w{i}") for i in range(BITMAP_WORDS)],
    )
    band_keys = F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64(F.lit(b), *[F.col(f"h{b * rows + j}") for j in range(rows)]).alias("key"))
        for b in range(bands)
    ])
    words = [f"w{i}" for i in range(BITMAP_WORDS)]
    buckets = sig.select("src", "deg", *words, F.explode(band_keys).alias("bk")).select("src", "deg", *words, "bk.band", "bk.key")
    left, right = (buckets.select(F.col("src").alias(v), F.col("deg").alias(f"deg_{v}"), *[F.col(w).alias(f"{w}_{v}") for w in words], "band", "key")
                   for v in "ab")
    # Each bit that only one set has stands for at least one neighbour that the other lacks.
    shared = lambda v, other: F.col(f"deg_{v}") - sum(F.bit_count(F.col(f"{w}_{v}").bitwiseAND(F.bitwise_not(f"{w}_{other}"))) for w in words)
    most = F.least(shared("a", "b"), shared("b", "a"))
    near = most / (F.col("deg_a") + F.col("deg_b") - most) >= threshold
    return left.join(right, ["band", "key"]).where((F.col("a") < F.col("b")) & near).select("a", "b", "deg_a", "deg_b").distinct()


def similar_neighbourhoods(links: DataFrame, *, min_neighbours: int = 3, threshold: float = 0.7,
                           bands: int = 20, rows: int = 4) -> DataFrame:
    """Unordered vertex pairs whose neighbour sets have Jaccard index >= ``threshold``.

    A pair with Jaccard J becomes a candidate with probability
    ``1 - (1 - J**rows)**bands`` (about 0.9999 at J = 0.8 with the
    defaults); candidates are verified exactly, so every reported index is
    exact. Vertices with equal sets (compared by degree and two 64-bit hash
    sums) are compared once, through the smallest of them, however many
    share a set. A bitmap of each set's hashed neighbours gives the most that
    two sets can have in common; neighbours are only joined for candidates
    that this leaves above the threshold. Returns ``(a, b, jaccard)`` with
    ``a < b``. Needs Spark's checkpoint folder to be set.
    """
    arcs = both_directions(links)
    sets = arcs.groupBy("src").agg(
        F.count(F.lit(1)).alias("deg"), F.bit_xor(F.xxhash64("dst")).alias("x"), F.bit_xor(F.xxhash64("dst", F.lit(1))).alias("y"),
    ).where(F.col("deg") >= min_neighbours)
    first = sets.groupBy("deg", "x", "y").agg(F.min("src").alias("first"))
    members = sets.join(first, ["deg", "x", "y"]).select("src", "first", "deg").checkpoint()
    # Neighbour rows of one vertex per set; the candidates and the exact verification both read them.
    kept = arcs.join(members.where(F.col("src") == F.col("first")).select("src", "deg"), "src").checkpoint()
    cand = candidate_pairs(kept, threshold, bands, rows)
    na = kept.select(F.col("src").alias("a"), F.col("dst").alias("x"))
    nb = kept.select(F.col("src").alias("b"), F.col("dst").alias("x"))
    common = cand.join(na, "a").join(nb, ["b", "x"]).groupBy("a", "b", "deg_a", "deg_b").agg(F.count(F.lit(1)).alias("common"))
    jaccard = F.col("common") / (F.col("deg_a") + F.col("deg_b") - F.col("common"))
    scored = common.select(F.col("a").alias("first"), F.col("b").alias("other"), jaccard.alias("jaccard")).where(F.col("jaccard") >= threshold)
    equal = members.select("first", F.col("first").alias("other"), F.lit(1.0).alias("jaccard")).distinct()
    of_a = members.select("first", F.col("src").alias("m"))
    of_b = members.select(F.col("first").alias("other"), F.col("src").alias("n"))
    pairs = scored.unionByName(equal).join(of_a, "first").join(of_b, "other")
    return pairs.where((F.col("first") != F.col("other")) | (F.col("m") < F.col("n"))).select(
        F.least("m", "n").alias("a"), F.greatest("m", "n").alias("b"), "jaccard")

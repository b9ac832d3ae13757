"""Per-group selection and collection without whole-group windows.

A window partitioned by a key moves every row of that key into one task;
with a hot key (one ordered gene pair can hold a large share of all
records) that task becomes the job. The operators here use aggregates
instead: Spark combines them map-side before the shuffle, so a hot group
arrives at its reducer already reduced to a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last(c: Column) -> list[Column]:
    """Sort keys that order ``c`` ascending with nulls after every value."""
    return [c.isNull(), c]


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   payload: Sequence[str]) -> DataFrame:
    """One row per group: the payload of the row that sorts first by ``order``.

    Implemented as ``min(struct(order..., payload))``, a partial
    aggregate, so exact ties on every sort key pick identical payloads
    only if the payload is part of the order; otherwise any tied row.
    """
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(p) for p in payload]).alias("_row"),
    )
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best._row")[p].alias(p) for p in payload])


def sole_minimum(df: DataFrame, keys: Sequence[str], order_col: str, payload: Sequence[str]) -> DataFrame:
    """Rows that hold their group's smallest ``order_col`` alone.

    A group whose minimum is shared by two or more rows yields nothing.
    ``order_col`` must be non-null. Two partial aggregates: count rows per
    (group, value), then keep the smallest value with its count.
    """
    others = [p for p in payload if p != order_col]
    per_value = df.groupBy(*keys, order_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*[F.col(p) for p in others])).alias("_row"),
    )
    best = per_value.groupBy(*keys).agg(
        F.min(F.struct(F.col(order_col).alias("_v"), F.col("_n"), F.col("_row"))).alias("_b")
    )
    out = best.where(F.col("_b._n") == 1)
    cols = []
    for p in payload:
        cols.append((F.col("_b._v") if p == order_col else F.col("_b._row")[p]).alias(p))
    return out.select(*keys, *cols)


def rank_max_ties(df: DataFrame, keys: Sequence[str], order_col: str, out: str = "rank") -> DataFrame:
    """Ascending rank within each group where ties take the highest rank.

    A row's rank is the number of rows of its group whose value is less
    than or equal to its own. The running count is taken over the
    distinct (group, value) counts, which are far fewer than rows, with
    :func:`running_sum` (no whole-group window), and joined back on
    (group, value); ``order_col`` must be non-null.
    """
    counts = df.groupBy(*keys, order_col).agg(F.count(F.lit(1)).alias("_n"))
    ranks = running_sum(counts, keys, [F.col(order_col)], out, weight=F.col("_n")).select(*keys, order_col, out)
    return df.join(ranks, [*keys, order_col], "inner")


def collect_first_seen(df: DataFrame, key: str, value: str, order_col: str, out: str) -> DataFrame:
    """Each key's distinct values in order of first appearance.

    Distinct ``(key, value)`` pairs keep their earliest ``order_col``
    (a partial aggregate), then each key sorts its pairs by that position.
    Null keys and null values are dropped.
    """
    firsts = (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.min(order_col).alias("_first"))
    )
    return firsts.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("_first"), F.col(value).alias("_v")))),
            lambda s: s["_v"],
        ).alias(out)
    )


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str,
                weight: Column | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (default 1) over the rows of the
    same group that sort at or before each row by ``order``.

    A window partitioned by the group would move a whole group into one
    task. Instead the rows are range-partitioned on (group, order), which
    splits a hot group over many tasks; each task sums its own slice, and
    each slice's offset is the total of the same group's earlier slices,
    taken from a table with at most one row per (slice, group). ``order``
    must make rows unique within a group for a row number, or may repeat
    for a count of rows at or before a value when the rows are already one
    per value. Keys and order values must be non-null.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    w = weight if weight is not None else F.lit(1)
    ordered = df.withColumn("_w", w).repartitionByRange(parts, *[F.col(k) for k in keys], *order)
    ordered = ordered.withColumn("_slice", F.spark_partition_id())
    inside = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # Slice bounds come from sampling the input; materialise the slices once
    # so the per-slice sums and the offsets see the same assignment.
    local = ordered.withColumn("_local", F.sum("_w").over(inside)).checkpoint(eager=True)
    totals = local.groupBy("_slice", *keys).agg(F.sum("_w").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, ["_slice", *keys])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_w", "_slice", "_local", "_offset"
    )


def pairwise_overlap(rows: DataFrame, group: str, keys: Sequence[str]) -> DataFrame:
    """For every two values of ``group``: distinct keys of each, and keys in both.

    Returns ``(group_a, group_b, size_a, size_b, shared)`` with
    ``group_a < group_b`` for every two non-null group values, sharing
    nothing included. A key counts as shared when all its columns are
    present in both groups. Each key's groups are gathered as a sorted set,
    whose size is bounded by the number of groups (a small vocabulary such
    as resources or screens), and the key gives one row per two of its
    groups; the shared counts then combine map-side. No row of one group
    is ever paired with the rows of another.
    """
    distinct = rows.select(group, *keys).distinct()
    sizes = distinct.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    present = F.col(group).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    per_key = distinct.where(present).groupBy(*keys).agg(F.array_sort(F.collect_set(group)).alias("_gs"))
    shared = (
        per_key.select(F.explode(_two_of(F.col("_gs"))).alias("_c"))
        .groupBy(F.col("_c.a").alias("group_a"), F.col("_c.b").alias("group_b"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    names = sizes.agg(F.array_sort(F.collect_list(group)).alias("_names"))
    combos = names.select(F.explode(_two_of(F.col("_names"))).alias("_c")).select(
        F.col("_c.a").alias("group_a"), F.col("_c.b").alias("group_b")
    )
    sa = sizes.select(F.col(group).alias("group_a"), F.col("_size").alias("size_a"))
    sb = sizes.select(F.col(group).alias("group_b"), F.col("_size").alias("size_b"))
    out = combos.join(sa, "group_a").join(sb, "group_b").join(shared, ["group_a", "group_b"], "left")
    return out.select(
        "group_a", "group_b", "size_a", "size_b", F.coalesce("shared", F.lit(0)).cast("long").alias("shared")
    )


def _two_of(arr: Column) -> Column:
    """Every two elements ``(a, b)`` of a sorted array, ``a`` before ``b``."""
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )

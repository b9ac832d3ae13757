"""Near-copies of texts, found by SimHash fingerprints and multi-index hashing.

A text's fingerprint takes the majority of each bit over the hashes of its
word shingles, so texts that share most shingles differ in few bits. Two
fingerprints within ``max_bits`` bits of each other agree, on at least one
of their two halves, up to ``max_bits // 2`` bits. Each half is therefore a
lookup table: a fingerprint enumerates the small Hamming ball around each of
its halves, fetches the fingerprints stored under those values, and keeps
those whose complete distance is small enough.
"""

from __future__ import annotations

from itertools import combinations, count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeforge.llm.store import stored
from edgeforge.operators.graph import connected_components

HALF_BITS = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * np.add.reduce(bits, axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column | str, shingle: int) -> Column:
    """The fingerprint of every text of a column, as a long."""

    @F.pandas_udf("long")
    def udf(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return udf(text)


def _masks(bits: range, most: int) -> Column:
    """Every XOR mask that flips at most ``most`` of the given bits, as an array of longs."""
    masks = [sum(1 << b for b in c) for n in range(most + 1) for c in combinations(bits, n)]
    return F.array(*[F.lit(m - (1 << 64) if m >= 1 << 63 else m) for m in masks])


def _halves(df: DataFrame) -> DataFrame:
    """One row per fingerprint and half: ``(fp, half, value)``."""
    low = F.col("fp").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    high = F.shiftrightunsigned("fp", HALF_BITS)
    return df.select("fp", F.posexplode(F.array(low, high)).alias("half", "value"))


def fingerprint_links(fingerprints: DataFrame, max_bits: int, crowded: int = 1000) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct ``fp`` values within ``max_bits`` bits.

    Two fingerprints are connected, directly or through others, exactly if a
    chain of steps of at most ``max_bits`` bits joins them. Most links are the
    close pairs themselves. Where more than ``crowded`` fingerprints share one
    half, as in a huge group of near-copies, listing pairs would grow with the
    square of the group. There every fingerprint lists the values within
    ``max_bits // 2`` bits (near) and those within the remaining bits (far).
    All that meet at a value which is near to one of them are linked to it:
    two close fingerprints always meet at such a value, and two that meet
    through it are never farther apart than a chain of allowed steps. This
    takes a fixed number of rows per fingerprint. ``max_bits`` is 0 to 3.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    index = _halves(fingerprints)
    ball = F.array_distinct(F.transform(
        _masks(range(HALF_BITS), max_bits // 2), lambda m: F.col("value").bitwiseOR(m)))
    # Of two halves that differ in one bit, only the one without it looks for the other.
    probes = index.select("fp", "half", F.explode(ball).alias("value"))
    full = index.groupBy("half", "value").count().where(F.col("count") > crowded).select("half", "value").checkpoint()
    if full.isEmpty():
        return _close_pairs(probes, index, max_bits)
    crowd = probes.join(full, ["half", "value"], "left_semi").select("fp").distinct().checkpoint()
    rest = index.join(full, ["half", "value"], "left_anti")
    return _close_pairs(probes, rest, max_bits).unionByName(_meeting_links(crowd, max_bits)).distinct()


def _close_pairs(probes: DataFrame, index: DataFrame, max_bits: int) -> DataFrame:
    found = index.select(F.col("fp").alias("other"), "half", "value")
    distance = F.bit_count(F.col("fp").bitwiseXOR(F.col("other")))
    return (
        probes.join(found, ["half", "value"])
        .where((F.col("fp") != F.col("other")) & (distance <= max_bits))
        .select(F.least("fp", "other").alias("src"), F.greatest("fp", "other").alias("dst"))
        .distinct()
    )


def _meeting_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    def reach(bits: int) -> DataFrame:
        values = F.transform(_masks(range(64), bits), lambda m: F.col("fp").bitwiseXOR(m))
        return crowd.select("fp", F.explode(values).alias("at"))

    near = reach(max_bits // 2).groupBy("at").agg(F.min("fp").alias("hub"))
    met = reach(max_bits - max_bits // 2).join(near, "at").where(F.col("fp") != F.col("hub"))
    return met.select(F.least("fp", "hub").alias("src"), F.greatest("fp", "hub").alias("dst")).distinct()


def near_copy_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     max_bits: int = 3, crowded: int = 1000) -> DataFrame:
    """``(id, fp, component_id)`` for every row: the smallest id among its near-copies.

    Equal fingerprints are grouped before any comparison, so exact copies
    cost one row. Texts that are null or have no words share fingerprint 0
    and are compared like any other. Rows with a null id get a component but
    never name one unless all its ids are null; repeated rows stay repeated.
    Other columns of ``docs`` are ignored.
    """
    marked = docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("fp")).checkpoint()
    first = marked.groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    links = fingerprint_links(first.select("fp"), max_bits, crowded)
    parts = connected_components(first.select(F.col("fp").alias("id")), links)
    named = first.join(parts, first["fp"] == parts["id"]).select("fp", "first_id", "component")
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(lowest, "component").select("fp", "component_id")
    return marked.join(labels, "fp").select("id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                       max_bits: int = 3) -> DataFrame:
    """``docs`` without near-copies: of each group one row stays, the one with the smallest id.

    All columns are kept. Rows are told apart by a key of their own, so of rows
    with equal ids, as of those without any, one stays at most; a row without
    an id stays only if its whole group has none.
    """
    # Written first, so that every row keeps its key.
    key = next(name for name in (f"_row{i}" for i in count()) if name not in docs.columns)
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()))
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(key).alias("row"))
    groups = near_copy_groups(rows.select(place.alias("place"), F.col(text_col).alias("text")), id_col="place",
                              text_col="text", shingle=shingle, max_bits=max_bits)
    # Written too, so that its size is known: while it is small, the texts are not shuffled.
    dropped = stored(groups.where(F.col("id.row") != F.col("component_id.row")).select(F.col("id.row").alias(key)))
    return rows.join(dropped, key, "left_anti").drop(key)

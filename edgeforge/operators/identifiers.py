"""Joins that translate identifiers: lookups, edge end mapping, crosswalks, aliases.

All are single-key equi-joins, so Spark picks the strategy: a sort-merge
join by default, turned into a broadcast join at run time by adaptive
execution when a side proves small, and split by the adaptive skew-join
rule when a hub key (a hub gene or protein) makes one partition large.
No side is force-broadcast, since mapping tables grow with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeforge.functions.text import split_literal


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def enrich(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, take: dict[str, str]) -> DataFrame:
    """Left lookup: add ``take`` (lookup column -> new name) matched on a key.

    Rows without a match keep nulls; a key present several times in the
    lookup multiplies the row, exactly as a relational left join does.
    """
    tag = f"__key_{right_key}"
    side = lookup.select(F.col(right_key).alias(tag), *[F.col(c).alias(n) for c, n in take.items()])
    return df.join(side, df[left_key] == side[tag], "left").drop(tag)


def map_edge_endpoints(
    edges: DataFrame,
    mapping: DataFrame,
    *,
    end_1: str,
    end_2: str,
    key: str,
    value: str,
    out_1: str,
    out_2: str,
) -> DataFrame:
    """Translate both ends of an edge through one mapping table.

    Each edge yields one row per pair of matching mapping rows; an edge
    with an unmatched end is dropped (two inner joins).
    """
    m1 = mapping.select(F.col(key).alias("__k1"), F.col(value).alias(out_1))
    m2 = mapping.select(F.col(key).alias("__k2"), F.col(value).alias(out_2))
    joined = edges.join(m1, edges[end_1] == m1["__k1"], "inner")
    joined = joined.join(m2, joined[end_2] == m2["__k2"], "inner")
    return joined.drop("__k1", "__k2")


def compose_crosswalk(ab: DataFrame, bc: DataFrame, *, a: str, b: str, c: str) -> DataFrame:
    """Derive an ``a -> c`` mapping through a shared ``b``; every combination kept."""
    left = ab.select(F.col(a), F.col(b).alias("__b"))
    right = bc.select(F.col(b).alias("__b2"), F.col(c))
    return left.join(right, left["__b"] == right["__b2"], "inner").select(a, c)


def alias_table(genes: DataFrame, *, list_sep: str = "|", id_col: str = "gene_id",
                symbol_col: str = "gene_symbol", alias_col: str = "alternative_symbols",
                accession_col: str = "protein_accession") -> DataFrame:
    """Stack each gene's symbol, split aliases and split accessions.

    One ``(gene_id, gene_symbol)`` row per name, built in a single pass
    over the gene table. The symbol row is kept even when the symbol is
    null; a null list adds nothing, and empty pieces are kept.
    """
    empty = F.array().cast("array<string>")
    names = F.concat(
        F.array(F.col(symbol_col)),
        F.coalesce(split_literal(F.col(alias_col), list_sep), empty),
        F.coalesce(split_literal(F.col(accession_col), "|"), empty),
    )
    return genes.select(F.col(id_col).alias("gene_id"), F.explode(names).alias("gene_symbol"))


def resolve_names(df: DataFrame, aliases: DataFrame, *, name_col: str, alias_name: str = "gene_symbol",
                  alias_id: str = "gene_id", out: str = "gene_id") -> DataFrame:
    """Left-join names to ids; unmatched rows keep a null id, ambiguous ones multiply."""
    return enrich(df, aliases, name_col, alias_name, {alias_id: out})


def exists_in(df: DataFrame, other: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``df`` with at least one match in ``other`` (semi join)."""
    cond: Column | None = None
    right = other.select(*[F.col(r).alias(f"__r{i}") for i, (_, r) in enumerate(on)])
    for i, (left, _) in enumerate(on):
        c = df[left] == right[f"__r{i}"]
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left_semi")

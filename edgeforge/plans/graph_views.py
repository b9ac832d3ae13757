"""Unified edge lists and the node and summary tables a graph load needs.

All summaries are grouped aggregates that Spark combines map-side, so a
hub gene's many rows are reduced inside each task before the shuffle.
Distinct counts use ``size(collect_set(...))`` only where the set is
bounded by a small vocabulary (resources); elsewhere ``count(DISTINCT)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeforge.functions.text import after_last
from edgeforge.operators.identifiers import union_all

GENE_GENE_RESOURCES = {
    "biogrid": "biogrid_target_target",
    "human_interactome": "human_interactome_target_target",
    "pathwaycommons": "pathwaycommons_target_target",
    "string": "string_target_target",
}
GENE_DISEASE_RESOURCES = {
    "ctd": "ctd_target_disease",
    "disgenet": "disgenet_target_disease",
    "jensenlab": "jensenlab_target_disease",
    "psygenet": "psygene_target_disease",
    "ttd": "ttd_target_disease",
}


def gene_gene_edges(tables: dict[str, DataFrame]) -> DataFrame:
    """Bag union of the gene-gene edge tables, tagged by resource."""
    parts = [
        tables[resource].select(F.lit(resource).alias("resource"), "gene_id_1", "gene_id_2")
        for resource in GENE_GENE_RESOURCES
    ]
    return union_all(parts)


def gene_disease_edges(tables: dict[str, DataFrame]) -> DataFrame:
    """Bag union of the gene-disease edge tables; disease ids as each source spells them."""
    parts = []
    for resource in GENE_DISEASE_RESOURCES:
        t = tables[resource]
        gene = F.col("gene_id").cast("long") if "gene_id" in t.columns else F.lit(None).cast("long")
        prot = F.col("protein_id") if "protein_id" in t.columns else F.lit(None).cast("string")
        parts.append(t.select(F.lit(resource).alias("resource"), gene.alias("gene_id"),
                              prot.alias("protein_id"), "disease_id"))
    return union_all(parts)


def gene_nodes(genes: DataFrame) -> DataFrame:
    """One node per gene of the lookup, with its sorted Ensembl and nomenclature ids."""
    return genes.groupBy("gene_id").agg(
        F.min("gene_symbol").alias("gene_symbol"),
        F.min("gene_name").alias("gene_name"),
        F.min("chromosome").alias("chromosome"),
        F.min("type_of_gene").alias("type_of_gene"),
        F.array_sort(F.collect_set(after_last(F.col("ensembl_id"), ":"))).alias("ensembl_ids"),
        F.array_sort(F.collect_set("hgnc_id")).alias("hgnc_ids"),
    )


def disease_nodes(edges: DataFrame) -> DataFrame:
    """One node per disease id used by any gene-disease edge."""
    return (
        edges.where(F.col("disease_id").isNotNull())
        .groupBy("disease_id")
        .agg(
            F.array_sort(F.collect_set("resource")).alias("resources"),
            F.count(F.lit(1)).alias("edge_rows"),
        )
    )


def gene_pair_support(edges: DataFrame) -> DataFrame:
    """Per ordered gene pair: the resources and rows that support it."""
    agg = edges.groupBy("gene_id_1", "gene_id_2").agg(
        F.array_sort(F.collect_set("resource")).alias("resources"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        "gene_id_1", "gene_id_2", "resources", F.size("resources").cast("long").alias("n_resources"), "n_rows"
    )


def undirected_gene_pairs(edges: DataFrame) -> DataFrame:
    """Directed edges collapsed to unordered pairs, with support and direction."""
    a, b = F.col("gene_id_1"), F.col("gene_id_2")
    keyed = edges.select(
        F.least(a, b).alias("gene_a"),
        F.greatest(a, b).alias("gene_b"),
        "resource",
        (a < b).alias("_fwd"),
        (a > b).alias("_rev"),
    )
    agg = keyed.groupBy("gene_a", "gene_b").agg(
        F.size(F.collect_set("resource")).cast("long").alias("n_resources"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("_fwd").alias("_fwd"),
        F.max("_rev").alias("_rev"),
    )
    both = (F.col("gene_a") != F.col("gene_b")) & F.col("_fwd") & F.col("_rev")
    return agg.select("gene_a", "gene_b", "n_resources", "n_rows", F.coalesce(both, F.lit(False)).alias("both_directions"))


def incidences(edges: DataFrame) -> DataFrame:
    """Each edge row seen from both ends: ``(gene_id, other, out, in)``."""
    ends = F.explode(
        F.array(
            F.struct(F.col("gene_id_1").alias("gene_id"), F.col("gene_id_2").alias("other"),
                     F.lit(1).alias("out"), F.lit(0).alias("inc")),
            F.struct(F.col("gene_id_2").alias("gene_id"), F.col("gene_id_1").alias("other"),
                     F.lit(0).alias("out"), F.lit(1).alias("inc")),
        )
    )
    return edges.select(ends.alias("e")).select("e.*").where(F.col("gene_id").isNotNull())


def gene_degree(edges: DataFrame) -> DataFrame:
    """Distinct partners and outgoing / incoming edge rows of every gene."""
    inc = incidences(edges)
    other = F.when(F.col("other") != F.col("gene_id"), F.col("other"))
    return inc.groupBy("gene_id").agg(
        F.count_distinct(other).alias("partners"),
        F.sum("out").cast("long").alias("out_rows"),
        F.sum("inc").cast("long").alias("in_rows"),
    )


def hub_genes(degree: DataFrame, gene_info: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` genes by distinct partners (ties by smaller id), with symbols."""
    ranked = degree.orderBy(F.col("partners").desc(), F.col("gene_id").asc()).limit(top)
    symbols = gene_info.groupBy("gene_id").agg(F.min("symbol").alias("gene_symbol"))
    pos = F.row_number().over(Window.orderBy(F.col("partners").desc(), F.col("gene_id").asc()))
    out = ranked.join(symbols, "gene_id", "left")
    return out.select(pos.cast("long").alias("position"), "gene_id", "partners", "gene_symbol")


def disease_gene_counts(edges: DataFrame) -> DataFrame:
    """Per resource and disease: distinct genes, distinct proteins and rows."""
    return (
        edges.where(F.col("disease_id").isNotNull())
        .groupBy("resource", "disease_id")
        .agg(
            F.count_distinct("gene_id").alias("genes"),
            F.count_distinct("protein_id").alias("proteins"),
            F.count(F.lit(1)).alias("edge_rows"),
        )
    )


def gene_disease_profile(edges: DataFrame) -> DataFrame:
    """Per gene: distinct diseases, linking resources and rows."""
    return (
        edges.where(F.col("gene_id").isNotNull())
        .groupBy("gene_id")
        .agg(
            F.count_distinct("disease_id").alias("diseases"),
            F.size(F.collect_set("resource")).cast("long").alias("resources"),
            F.count(F.lit(1)).alias("edge_rows"),
        )
    )

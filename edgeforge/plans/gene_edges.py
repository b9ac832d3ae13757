"""Stage 1 gene-gene edges from four resources.

* curated interaction records (``biogrid_*``): one record per ordered pair,
* binary screens (``human_interactome_target_target``),
* typed pathway interactions (``pathwaycommons_target_target``),
* scored protein network links (``string_target_target``).

Edges stay directed and self-pairs stay; no job canonicalises pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeforge.functions.text import after_last, descending_number, nullify
from edgeforge.operators.identifiers import map_edge_endpoints
from edgeforge.operators.records import asc_nulls_last, first_by_order, rank_max_ties, sole_minimum

HUMAN_TAXON = 9606
EDGE_PAYLOAD = ["phenotypes", "pubmed_evidence", "score", "source"]
BIOGRID_COLUMNS = ["gene_id_1", "gene_id_2", *EDGE_PAYLOAD]
PAIR = ["gene_id_1", "gene_id_2"]


def biogrid_human_records(records: DataFrame) -> DataFrame:
    """Human-human records with ``-`` nulled and a known gene at both ends."""
    human = records.where((F.col("organism_a") == HUMAN_TAXON) & (F.col("organism_b") == HUMAN_TAXON))
    return human.select(
        "interaction_id",
        F.col("entrez_gene_a").alias("gene_id_1"),
        F.col("entrez_gene_b").alias("gene_id_2"),
        nullify(F.col("qualifications"), "-").alias("phenotypes"),
        nullify(F.col("pubmed_id"), "-").alias("pubmed_evidence"),
        nullify(F.col("score"), "-").alias("score"),
        nullify(F.col("source_database"), "-").alias("source"),
    ).where(F.col("gene_id_1").isNotNull() & F.col("gene_id_2").isNotNull())


def biogrid_target_target(records: DataFrame) -> DataFrame:
    """One edge per ordered pair, kept only when one record holds the lowest score.

    This is the legacy ranking that the default keeps: scores are compared as
    text, ranks ascend and tied rows share the highest rank, and only
    rank 1 is kept, so a pair whose lowest score is shared by several
    records, or a record without score, yields nothing.
    """
    scored = biogrid_human_records(records).where(F.col("score").isNotNull())
    return sole_minimum(scored, PAIR, "score", EDGE_PAYLOAD).select(*BIOGRID_COLUMNS)


def biogrid_target_target_corrected(records: DataFrame) -> DataFrame:
    """Exactly one edge per ordered pair: the record with the highest numeric score.

    Non-numeric and missing scores rank below every number; ties go to
    the smallest pubmed id, then phenotypes, then source (nulls last).
    The score keeps its original text.
    """
    recs = biogrid_human_records(records)
    order = [
        *asc_nulls_last(descending_number(F.col("score"))),
        *asc_nulls_last(F.col("pubmed_evidence")),
        *asc_nulls_last(F.col("phenotypes")),
        *asc_nulls_last(F.col("source")),
    ]
    return first_by_order(recs, PAIR, order, EDGE_PAYLOAD).select(*BIOGRID_COLUMNS)


def interaction_release_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """What to add, remove or update in a graph loaded from ``earlier`` so that it matches ``later``.

    Both are releases of the interaction records. Each gives one record per
    ordered gene pair, as :func:`biogrid_target_target_corrected` picks it;
    pairs with equal records give no row.
    """
    record = F.struct(*EDGE_PAYLOAD)
    before = biogrid_target_target_corrected(earlier).select(*PAIR, record.alias("before"))
    after = biogrid_target_target_corrected(later).select(*PAIR, record.alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return before.join(after, PAIR, "full").where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *PAIR, change.alias("change"), F.col("before.score").alias("score_before"), F.col("after.score").alias("score_after"))


def biogrid_pair_ranks(records: DataFrame) -> DataFrame:
    """Every scored record with its ascending max-tie rank inside its pair."""
    scored = biogrid_human_records(records).where(F.col("score").isNotNull())
    ranked = rank_max_ties(scored, PAIR, "score", "score_rank")
    return ranked.select("interaction_id", "gene_id_1", "gene_id_2", "score", "score_rank")


def distinct_screen_pairs(screens: DataFrame) -> DataFrame:
    """Distinct ordered Ensembl pairs over all screens (reversed pairs differ)."""
    return screens.select("ensembl_id_1", "ensembl_id_2").distinct()


def human_interactome_target_target(screens: DataFrame, gene_map: DataFrame) -> DataFrame:
    """Screen pairs mapped to gene pairs; pairs are made distinct before mapping only."""
    mapped = map_edge_endpoints(
        distinct_screen_pairs(screens), gene_map,
        end_1="ensembl_id_1", end_2="ensembl_id_2", key="ensembl_id", value="gene_id",
        out_1="gene_id_1", out_2="gene_id_2",
    )
    return mapped.select("gene_id_1", "gene_id_2", F.lit("human_interactome").alias("source"))


def pathwaycommons_target_target(pathways: DataFrame, genes: DataFrame) -> DataFrame:
    """Typed interactions whose two participants both equal a primary gene symbol."""
    edges = pathways.select(
        "participant_a",
        "participant_b",
        F.col("interaction_type").alias("association_type"),
        F.col("interaction_data_source").alias("source"),
        nullify(F.col("interaction_pubmed_id"), "").alias("pubmed_evidence"),
    )
    mapped = map_edge_endpoints(
        edges, genes.select("gene_symbol", "gene_id"),
        end_1="participant_a", end_2="participant_b", key="gene_symbol", value="gene_id",
        out_1="gene_id_1", out_2="gene_id_2",
    )
    return mapped.select("gene_id_1", "gene_id_2", "association_type", "source", "pubmed_evidence")


def dated_gene_pairs(records: DataFrame, pathways: DataFrame, genes: DataFrame) -> DataFrame:
    """``(ingested_at, a, b)``: the gene pair of every human interaction record and mapped pathway interaction."""
    human = records.where((F.col("organism_a") == HUMAN_TAXON) & (F.col("organism_b") == HUMAN_TAXON)).select(
        "ingested_at", F.col("entrez_gene_a").alias("a"), F.col("entrez_gene_b").alias("b")).dropna(subset=["a", "b"])
    mapped = map_edge_endpoints(
        pathways.select("ingested_at", "participant_a", "participant_b"), genes.select("gene_symbol", "gene_id"),
        end_1="participant_a", end_2="participant_b", key="gene_symbol", value="gene_id", out_1="a", out_2="b")
    return human.unionByName(mapped.select("ingested_at", "a", "b"))


def strip_links(links: DataFrame) -> DataFrame:
    """Network links with the taxon prefix removed from both protein ids."""
    return links.select(
        after_last(F.col("protein1"), ".").alias("protein1"),
        after_last(F.col("protein2"), ".").alias("protein2"),
        *[c for c in links.columns if c not in ("protein1", "protein2")],
    )


def string_target_target(links: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Scored protein links mapped to gene pairs; no score threshold."""
    mapped = map_edge_endpoints(
        strip_links(links).select("protein1", "protein2", "combined_score"), crosswalk,
        end_1="protein1", end_2="protein2", key="string_id", value="gene_id",
        out_1="gene_id_1", out_2="gene_id_2",
    )
    return mapped.select("gene_id_1", "gene_id_2", F.col("combined_score").cast("long"))

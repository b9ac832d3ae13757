"""Quality and coverage reports, and links that attach proteins to genes.

* ``gene_xrefs``: every cross-reference of every gene, any namespace.
* ``malformed_line_quarantine``: data lines whose width differs from the header.
* ``ambiguous_aliases``: names that resolve to several genes (they multiply edges).
* ``unmapped_identifiers`` / ``mapping_coverage``: what each mapping job loses.
* ``uniprot_gene_links`` / ``ttd_gene_disease_edges``: protein entries to genes.
* ``one_way_links`` / ``screen_overlap``: consistency checks of two sources.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeforge.functions.text import after_first, before_first, split_literal, trim_spaces
from edgeforge.operators.identifiers import union_all
from edgeforge.operators.products import sums_over_common_keys
from edgeforge.operators.records import pairwise_overlap
from edgeforge.operators.spelling import nearest_names
from edgeforge.plans.disease_edges import CTD_DATA_START, CTD_HEADER_LINE, PSYGENET_MEMBER
from edgeforge.plans.gene_edges import distinct_screen_pairs, strip_links
from edgeforge.sources.lines import field_counts, files_with_prefix


def gene_xrefs(gene_info: DataFrame) -> DataFrame:
    """One row per cross-reference piece: namespace before the first ``:``, id after it."""
    pieces = gene_info.where(F.col("dbxrefs") != "-").select(
        "gene_id", F.explode(split_literal(F.col("dbxrefs"), "|")).alias("piece")
    )
    return pieces.select(
        "gene_id",
        before_first(F.col("piece"), ":").alias("namespace"),
        after_first(F.col("piece"), ":").alias("xref_id"),
    )


def malformed_line_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines of headed files whose field count differs from their header's."""
    checks = [
        field_counts(files_with_prefix(lines, "hgnc/")),
        field_counts(files_with_prefix(lines, "string/")),
        field_counts(files_with_prefix(lines, "ctd/"), header_line=CTD_HEADER_LINE, data_start=CTD_DATA_START),
        field_counts(files_with_prefix(lines, "psygenet/").where(F.col("member") == PSYGENET_MEMBER)),
    ]
    counted = union_all(checks)
    return counted.where(F.col("expected_fields") != F.col("found_fields"))


def valid_lines(lines: DataFrame, quarantine: DataFrame) -> DataFrame:
    """``lines`` without the quarantined ones, for jobs that must skip them."""
    keys = quarantine.select(
        F.col("file_name").alias("q_file"), F.col("member").alias("q_member"), F.col("line_no").alias("q_line")
    )
    cond = (
        (lines["file_name"] == keys["q_file"])
        & lines["member"].eqNullSafe(keys["q_member"])
        & (lines["line_no"] == keys["q_line"])
    )
    return lines.join(keys, cond, "left_anti")


def ambiguous_aliases(aliases: DataFrame) -> DataFrame:
    """Alias texts that resolve to two or more distinct genes."""
    per = (
        aliases.where(F.col("gene_symbol").isNotNull() & F.col("gene_id").isNotNull())
        .select("gene_symbol", "gene_id")
        .distinct()
        .groupBy("gene_symbol")
        .agg(F.count(F.lit(1)).alias("n_genes"), F.array_sort(F.collect_list("gene_id")).alias("gene_ids"))
    )
    return per.where(F.col("n_genes") >= 2).select(F.col("gene_symbol").alias("alias"), "n_genes", "gene_ids")


def _unmatched(resource: str, rows: DataFrame, ids: Column, known: DataFrame, key: str) -> DataFrame:
    """Identifiers of ``rows`` absent from ``known[key]``; a row counts once per identifier."""
    held = rows.select(F.explode(F.array_distinct(ids)).alias("identifier")).where(
        F.col("identifier").isNotNull()
    )
    known_ids = known.select(F.col(key).alias("identifier")).where(F.col("identifier").isNotNull()).distinct()
    missing = held.join(known_ids, "identifier", "left_anti")
    return missing.groupBy("identifier").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(resource).alias("resource"), "identifier", "rows"
    )


def unmapped_identifiers(jensen: DataFrame, aliases: DataFrame, screens: DataFrame, gene_map: DataFrame,
                         pathways: DataFrame, genes: DataFrame, links: DataFrame,
                         crosswalk: DataFrame) -> DataFrame:
    """Source identifiers each mapping job could not match, with their row counts."""
    stripped = strip_links(links)
    return union_all([
        _unmatched("jensenlab", jensen, F.array("gene_symbol"), aliases, "gene_symbol"),
        _unmatched("human_interactome", screens, F.array("ensembl_id_1", "ensembl_id_2"), gene_map, "ensembl_id"),
        _unmatched("pathwaycommons", pathways, F.array("participant_a", "participant_b"), genes, "gene_symbol"),
        _unmatched("string", stripped, F.array("protein1", "protein2"), crosswalk, "string_id"),
    ])


def unmapped_name_suggestions(unmapped: DataFrame, genes: DataFrame) -> DataFrame:
    """The gene names nearest to each unmapped identifier, and the genes that bear them.

    Names are compared in lower case without outer white space. Gene names are
    the symbols and alternative symbols of the gene lookup.
    """
    plain = lambda c: F.lower(trim_spaces(F.col(c)))
    symbols = F.concat(F.array("gene_symbol"), F.filter(split_literal(F.coalesce("alternative_symbols", F.lit("")), ";"), lambda s: s != ""))
    names = genes.select("gene_id", F.explode(symbols).alias("name")).where(F.col("name").isNotNull()).distinct().withColumn("text", plain("name"))
    wanted = unmapped.select("identifier").distinct().withColumn("text", plain("identifier"))
    near = nearest_names(wanted.select("text"), names.select("text")).withColumnRenamed("name", "near")
    found = near.join(names.hint("merge"), near["near"] == names["text"]).groupBy("wanted").agg(
        F.min("distance").alias("distance"), F.array_sort(F.collect_set("name")).alias("suggestions"),
        F.array_sort(F.collect_set("gene_id")).alias("gene_ids"))
    return wanted.join(found, wanted["text"] == found["wanted"], "left").select(
        "identifier", "distance", F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"),
        F.coalesce("gene_ids", F.array().cast("array<bigint>")).alias("gene_ids"))


def _known_flag(rows: DataFrame, col: str, known: DataFrame, key: str, flag: str) -> DataFrame:
    """``rows`` with ``flag`` true where ``col`` is a known id; no row is added or lost."""
    ids = known.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    ids = ids.withColumn(flag, F.lit(True))
    joined = rows.join(ids, rows[col] == ids["__k"], "left").drop("__k")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _both_known(rows: DataFrame, end_1: str, end_2: str, known: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``__mapped`` true where both ends are known ids."""
    flagged = _known_flag(_known_flag(rows, end_1, known, key, "__k1"), end_2, known, key, "__k2")
    return flagged.withColumn("__mapped", F.col("__k1") & F.col("__k2"))


def _coverage_row(resource: str, inputs: DataFrame, output: DataFrame) -> DataFrame:
    """Input rows, those flagged ``__mapped``, and output rows: one pass over each."""
    tagged = union_all([
        inputs.select(F.lit("input").alias("kind"), F.col("__mapped")),
        output.select(F.lit("output").alias("kind"), F.lit(False).alias("__mapped")),
    ])
    return tagged.agg(
        F.count_if(F.col("kind") == "input").alias("input_rows"),
        F.count_if(F.col("__mapped")).alias("mapped_rows"),
        F.count_if(F.col("kind") == "output").alias("output_rows"),
    ).select(F.lit(resource).alias("resource"), "input_rows", "mapped_rows", "output_rows")


def mapping_coverage(jensen: DataFrame, aliases: DataFrame, screens: DataFrame, gene_map: DataFrame,
                     pathways: DataFrame, genes: DataFrame, links: DataFrame, crosswalk: DataFrame,
                     outputs: dict[str, DataFrame]) -> DataFrame:
    """Input rows, input rows that mapped, and output rows of each mapping job."""
    pairs = distinct_screen_pairs(screens)
    stripped = strip_links(links)
    jensen_flagged = _known_flag(jensen, "gene_symbol", aliases, "gene_symbol", "__mapped")
    rows = [
        _coverage_row("jensenlab", jensen_flagged, outputs["jensenlab"]),
        _coverage_row("human_interactome", _both_known(pairs, "ensembl_id_1", "ensembl_id_2", gene_map, "ensembl_id"),
                      outputs["human_interactome"]),
        _coverage_row("pathwaycommons", _both_known(pathways, "participant_a", "participant_b", genes, "gene_symbol"),
                      outputs["pathwaycommons"]),
        _coverage_row("string", _both_known(stripped, "protein1", "protein2", crosswalk, "string_id"),
                      outputs["string"]),
    ]
    return union_all(rows)


def _primary_names(col: Column) -> Column:
    """Trimmed, non-empty pieces of a ``;``-separated gene name list."""
    return F.filter(F.transform(split_literal(col, ";"), trim_spaces), lambda p: p != "")


def uniprot_gene_links(entries: DataFrame, gene_info: DataFrame) -> DataFrame:
    """Protein entries linked to gene ids through their primary gene names."""
    names = F.col("gene_names_primary")
    pieces = F.when(names.isNull() | (names == ""), F.array(F.lit(None).cast("string"))).otherwise(
        _primary_names(names)
    )
    entries = entries.select(F.col("entry").alias("uniprot_id"), F.explode(pieces).alias("gene_symbol"))
    genes = gene_info.select(F.col("symbol").alias("__sym"), "gene_id")
    out = entries.join(genes, entries["gene_symbol"] == genes["__sym"], "left")
    return out.select("uniprot_id", "gene_symbol", "gene_id")


def ttd_gene_disease_edges(indications: DataFrame, entries: DataFrame, gene_info: DataFrame) -> DataFrame:
    """Drug-target indications with gene ids reached through protein entries.

    Equal input rows are handled once with their multiplicity, so the
    result keeps the input bag without numbering rows. An input row with
    no gene at the end of the chain gives one row with a null gene id.
    """
    cols = ["protein_id", "disease_id", "disease_name", "phase_evidence"]
    rows = indications.select(trim_spaces(F.col("protein_id")).alias("protein_id"), *cols[1:])
    bag = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    ent = entries.select(F.col("entry").alias("__entry"), F.explode(_primary_names(F.col("gene_names_primary"))).alias("__sym"))
    genes = gene_info.select(F.col("symbol").alias("__gsym"), F.col("gene_id"))
    protein_genes = ent.join(genes, ent["__sym"] == genes["__gsym"], "inner").select("__entry", "gene_id")
    both = bag.join(protein_genes, bag["protein_id"] == protein_genes["__entry"], "left").select(*cols, "gene_id", "_n")
    out = both.select(*cols, "gene_id", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_r"))
    return out.select("protein_id", "gene_id", "disease_id", "disease_name", "phase_evidence")


def disease_resource_overlap(edges: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Gene-disease pairs per resource, and pairs shared by every two resources.

    Resources name diseases in different vocabularies, so each edge's
    disease id is replaced by its concept from ``crosswalk`` (``resource,
    disease_id, concept_id``); a pair is ``(gene_id, concept_id)`` of an edge
    with a gene and a known concept. ``jaccard`` is shared pairs over pairs
    in either.
    """
    concepts = crosswalk.select(
        F.col("resource").alias("__r"), F.col("disease_id").alias("__d"), "concept_id"
    ).distinct()
    keyed = edges.where(F.col("gene_id").isNotNull()).join(
        concepts, (edges["resource"] == concepts["__r"]) & (edges["disease_id"] == concepts["__d"])
    ).select("resource", "gene_id", "concept_id")
    out = pairwise_overlap(keyed, "resource", ["gene_id", "concept_id"])
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return out.select(
        F.col("group_a").alias("resource_a"), F.col("group_b").alias("resource_b"),
        F.col("size_a").alias("pairs_a"), F.col("size_b").alias("pairs_b"), "shared",
        (F.col("shared") / union).alias("jaccard"),
    )


def one_way_links(links: DataFrame) -> DataFrame:
    """Ordered protein pairs whose reverse never occurs (self-links excluded)."""
    a, b = F.col("protein1"), F.col("protein2")
    pairs = links.where(a != b).groupBy(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).agg(
        F.count_if(a < b).alias("up"), F.count_if(a > b).alias("down"))
    upward = F.col("up") > 0
    return pairs.where((F.col("up") == 0) | (F.col("down") == 0)).select(
        F.when(upward, F.col("low")).otherwise(F.col("high")).alias("protein1"),
        F.when(upward, F.col("high")).otherwise(F.col("low")).alias("protein2"),
        (F.col("up") + F.col("down")).alias("rows"))


def screen_overlap(screens: DataFrame) -> DataFrame:
    """Distinct pairs per screen and pairs shared by every two screens."""
    out = pairwise_overlap(screens, "screen", ["ensembl_id_1", "ensembl_id_2"])
    return out.select(
        F.col("group_a").alias("screen_a"), F.col("group_b").alias("screen_b"),
        F.col("size_a").alias("pairs_a"), F.col("size_b").alias("pairs_b"), "shared",
    )


def resource_overlap(edges: DataFrame) -> DataFrame:
    """Undirected gene pairs per interaction resource, and pairs shared by every two.

    A gene pair is the unordered ``{gene_id_1, gene_id_2}`` of an edge with
    both ends known, so a link one resource lists as A-B and another as
    B-A is shared. ``jaccard`` is shared pairs over pairs in either.
    """
    a, b = F.col("gene_id_1"), F.col("gene_id_2")
    keyed = edges.where(a.isNotNull() & b.isNotNull()).select(
        "resource", F.least(a, b).alias("gene_a"), F.greatest(a, b).alias("gene_b")
    )
    out = pairwise_overlap(keyed, "resource", ["gene_a", "gene_b"])
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return out.select(
        F.col("group_a").alias("resource_a"), F.col("group_b").alias("resource_b"),
        F.col("size_a").alias("pairs_a"), F.col("size_b").alias("pairs_b"), "shared",
        (F.col("shared") / union).alias("jaccard"),
    )


@lru_cache(maxsize=2)
def _log_factorials(up_to: int) -> np.ndarray:
    return np.array([math.lgamma(n + 1) for n in range(up_to + 1)])


@F.pandas_udf(T.DoubleType())
def _chance_of_overlap(shared: pd.Series, drawn: pd.Series, marked: pd.Series, total: pd.Series) -> pd.Series:
    """Chance that ``drawn`` of ``total`` genes hold at least ``shared`` of the ``marked`` ones."""
    if not len(total):
        return pd.Series([], dtype="float64")
    size = int(total.iloc[0])
    log = _log_factorials(size)
    cases, case = np.unique(np.stack([shared, drawn, marked], axis=1), axis=0, return_inverse=True)
    k, n, m = cases.T
    terms = np.minimum(n, m) - k + 1
    of = np.repeat(np.arange(len(cases)), terms)
    j = np.arange(len(of)) - np.repeat(np.cumsum(terms) - terms, terms) + k[of]
    n, m = n[of], m[of]
    possible = n - j <= size - m
    rest = np.where(possible, size - m - n + j, 0)
    chance = np.exp(log[m] - log[j] - log[m - j] + log[size - m] - log[n - j] - log[rest] - log[size] + log[n] + log[size - n])
    tail = np.minimum(1.0, np.bincount(of, np.where(possible, chance, 0.0), len(cases)))
    tail[cases[:, 0] <= np.maximum(0, cases[:, 1] + cases[:, 2] - size)] = 1.0
    return pd.Series(tail[case.ravel()])


def disease_pathway_enrichment(edges: DataFrame, genes: DataFrame, pathways: DataFrame) -> DataFrame:
    """Shared genes of every disease and pathway, with the hypergeometric upper tail as ``p_value``.

    A gene is in a pathway if a row of that pathway names its symbol. Only
    genes in at least one pathway count.
    """
    named = pathways.select(F.explode(F.array("participant_a", "participant_b")).alias("gene_symbol"), "pathway_names").distinct() \
        .select("gene_symbol", F.explode(split_literal(F.col("pathway_names"), ";")).alias("pathway")).where(F.col("pathway") != "")
    members = named.join(genes.select("gene_symbol", "gene_id").distinct(), "gene_symbol").select("gene_id", "pathway").distinct().checkpoint()
    mapped = members.select("gene_id").distinct()
    linked = edges.where(F.col("disease_id").isNotNull()).select("disease_id", "gene_id").distinct().join(mapped, "gene_id").checkpoint()
    key = F.col("gene_id").cast("string").alias("key")
    diseases = linked.join(linked.groupBy("disease_id").agg(F.count(F.lit(1)).alias("disease_genes")), "disease_id") \
        .select(F.struct("disease_id", "disease_genes").alias("row"), key)
    sets = members.join(members.groupBy("pathway").agg(F.count(F.lit(1)).alias("pathway_genes")), "pathway") \
        .select(key, F.struct("pathway", "pathway_genes").alias("column"), F.lit(1.0).alias("shared_genes"))
    counts = sums_over_common_keys(diseases, sets, ["shared_genes"]).select(
        "row.disease_id", "column.pathway", F.col("shared_genes").cast("long"), "row.disease_genes", "column.pathway_genes")
    chance = _chance_of_overlap("shared_genes", "disease_genes", "pathway_genes", F.lit(mapped.count()))
    return counts.withColumn("p_value", chance)

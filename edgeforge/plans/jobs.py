"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw tables as ``<name>.parquet``. Jobs that the
build stores (lookups and edge tables) return the table as read back
from the warehouse; the others compute from stored tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeforge.functions.text import plain_double
from edgeforge.operators import graph as gr
from edgeforge.operators import sketches as sk
from edgeforge.operators.identifiers import union_all as gr_union
from edgeforge.operators.records import running_sum

from edgeforge.plans import disease_edges as de
from edgeforge.plans import exports as ex
from edgeforge.plans import gene_edges as ge
from edgeforge.plans import graph_views as gv
from edgeforge.plans import lookups as lk
from edgeforge.plans import models as md
from edgeforge.plans import reports as rp
from edgeforge.plans.build import EdgeBuild
from edgeforge.plans.warehouse import stream_warehouse
from edgeforge.streaming import jobs as st
from edgeforge.sources.parquet import scan_parquet
from edgeforge.sources.sinks import write_import_files

def edge_build(spark: SparkSession, source_dir: str) -> EdgeBuild:
    """The build for ``source_dir``, whose stored tables belong to the inputs as they are now."""
    return EdgeBuild(spark, source_dir)


# -- stage 0: lookups -------------------------------------------------------------------

def entrez_genes(spark: SparkSession, source_dir: str) -> DataFrame:
    return edge_build(spark, source_dir).lookup("entrez_genes")


def uniprot_proteins(spark: SparkSession, source_dir: str) -> DataFrame:
    return edge_build(spark, source_dir).lookup("uniprot_proteins")


def string_proteins(spark: SparkSession, source_dir: str) -> DataFrame:
    return edge_build(spark, source_dir).lookup("string_proteins")


def hgnc_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return lk.hgnc_lookup(edge_build(spark, source_dir).lines())


def gene_protein_accessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return lk.gene_protein_accessions(edge_build(spark, source_dir).raw("gene_accessions"))


def ensembl_gene_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return edge_build(spark, source_dir).gene_map()


def gene_string_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    return edge_build(spark, source_dir).crosswalk()


def gene_alias_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return edge_build(spark, source_dir).aliases()


def gene_alias_table_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return edge_build(spark, source_dir).aliases(corrected=True)


def disgenet_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    build.export_snapshot()
    return build.snapshot("disgenet_network")


def disgenet_tables_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    build.export_snapshot(corrected=True)
    return build.snapshot("disgenet_network", corrected=True)


# -- stage 1: edges ---------------------------------------------------------------------

def _edge(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return edge_build(spark, source_dir).edge(name)

    job.__name__ = name
    job.__doc__ = f"The stored ``{name}`` edge table, built first if needed."
    return job


ctd_target_disease = _edge("ctd_target_disease")
ctd_target_disease_corrected = _edge("ctd_target_disease_corrected")
disgenet_target_disease = _edge("disgenet_target_disease")
jensenlab_target_disease = _edge("jensenlab_target_disease")
jensenlab_target_disease_corrected = _edge("jensenlab_target_disease_corrected")
psygene_target_disease = _edge("psygene_target_disease")
ttd_target_disease = _edge("ttd_target_disease")
ttd_target_disease_corrected = _edge("ttd_target_disease_corrected")
biogrid_target_target = _edge("biogrid_target_target")
biogrid_target_target_corrected = _edge("biogrid_target_target_corrected")
human_interactome_target_target = _edge("human_interactome_target_target")
pathwaycommons_target_target = _edge("pathwaycommons_target_target")
string_target_target = _edge("string_target_target")


# -- parsing views ----------------------------------------------------------------------

def ctd_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return de.ctd_raw_rows(edge_build(spark, source_dir).lines())


def ttd_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return de.ttd_raw_rows(edge_build(spark, source_dir).lines())


def ttd_indications(spark: SparkSession, source_dir: str) -> DataFrame:
    return de.ttd_indications(edge_build(spark, source_dir).lines())


def ttd_target_proteins(spark: SparkSession, source_dir: str) -> DataFrame:
    return de.ttd_target_proteins(edge_build(spark, source_dir).lines())


def icd11_label_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return de.icd11_label_parse(edge_build(spark, source_dir).lines())


def biogrid_pair_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    return ge.biogrid_pair_ranks(edge_build(spark, source_dir).raw("biogrid_interactions"))


def chemical_gene_disease_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return de.chemical_gene_disease_links(edge_build(spark, source_dir).lines())


def interaction_release_changes(spark: SparkSession, source_dir: str, earlier_until: str = "2026-10-01",
                                later_from: str = "2026-04-01") -> DataFrame:
    """Changes between two releases of the interaction records.

    The earlier release holds what arrived before ``earlier_until``, the later
    one what arrived from ``later_from`` on (midnight, UTC).
    """
    records = edge_build(spark, source_dir).raw("biogrid_interactions")
    until, since = (F.lit(f"{day} 00:00:00+00:00").cast(records.schema["ingested_at"].dataType)
                    for day in (earlier_until, later_from))
    return ge.interaction_release_changes(records.where(F.col("ingested_at") < until),
                                          records.where(F.col("ingested_at") >= since))


# -- stages -----------------------------------------------------------------------------

def stage_0_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return edge_build(spark, source_dir).stage_0()


def stage_1_build(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    if not build.stage_0_complete():
        build.stage_0()
    return build.stage_1()


def build_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    return edge_build(spark, source_dir).run_all()


# -- unified edges, nodes and summaries ---------------------------------------------------

def _gene_gene_edges(build: EdgeBuild) -> DataFrame:
    tables = {r: build.edge(t) for r, t in gv.GENE_GENE_RESOURCES.items()}
    return build.stored("edge", "gene_gene_edges", lambda: gv.gene_gene_edges(tables))


def _gene_disease_edges(build: EdgeBuild) -> DataFrame:
    tables = {r: build.edge(t) for r, t in gv.GENE_DISEASE_RESOURCES.items()}
    return build.stored("edge", "gene_disease_edges", lambda: gv.gene_disease_edges(tables))


def gene_gene_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gene_gene_edges(edge_build(spark, source_dir))


def gene_disease_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gene_disease_edges(edge_build(spark, source_dir))


def gene_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return gv.gene_nodes(edge_build(spark, source_dir).lookup("entrez_genes"))


def disease_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return gv.disease_nodes(gene_disease_edges(spark, source_dir))


def gene_pair_support(spark: SparkSession, source_dir: str) -> DataFrame:
    return gv.gene_pair_support(gene_gene_edges(spark, source_dir))


def undirected_gene_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return gv.undirected_gene_pairs(gene_gene_edges(spark, source_dir))


def gene_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    return gv.gene_degree(gene_gene_edges(spark, source_dir))


def hub_genes_top20(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    return gv.hub_genes(gv.gene_degree(_gene_gene_edges(build)), build.raw("gene_info"), top=20)


def disease_gene_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return gv.disease_gene_counts(gene_disease_edges(spark, source_dir))


def gene_disease_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return gv.gene_disease_profile(gene_disease_edges(spark, source_dir))


# -- reports and links ------------------------------------------------------------------

def gene_xrefs(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.gene_xrefs(edge_build(spark, source_dir).raw("gene_info"))


def malformed_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set lines aside that don't fit their file's header, and run the jobs that read such files on the others."""
    build = EdgeBuild(spark, source_dir, valid_lines_only=True)
    steps = [lambda: build.lookup("string_proteins"), lambda: build.edge("ctd_target_disease"), lambda: build.edge("psygene_target_disease")]
    malformed = build.malformed_lines()
    build.run_together(steps, len(steps))
    return malformed


def ambiguous_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.ambiguous_aliases(edge_build(spark, source_dir).aliases())


def _mapping_inputs(build: EdgeBuild) -> dict[str, DataFrame]:
    return {
        "jensen": build.raw("jensen_associations"),
        "aliases": build.aliases(),
        "screens": build.raw("screen_pairs"),
        "gene_map": build.gene_map(),
        "pathways": build.raw("pathway_interactions"),
        "genes": build.lookup("entrez_genes"),
        "links": build.raw("string_links"),
        "crosswalk": build.crosswalk(),
    }


def unmapped_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    return build.stored("side", "unmapped_identifiers", lambda: rp.unmapped_identifiers(**_mapping_inputs(build)))


def unmapped_name_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest gene names of every name in evidence and pathways that mapped to no gene."""
    unmapped = unmapped_identifiers(spark, source_dir).where(F.col("resource").isin("jensenlab", "pathwaycommons"))
    return rp.unmapped_name_suggestions(unmapped, edge_build(spark, source_dir).lookup("entrez_genes"))


def partner_counts_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each gene's partners in every month and year with interactions, from stored sketches of single days."""
    build = edge_build(spark, source_dir)

    def sketch() -> DataFrame:
        records, pathways = build.raw("biogrid_interactions"), build.raw("pathway_interactions")
        pairs = ge.dated_gene_pairs(records, pathways, build.lookup("entrez_genes"))
        day = st.utc_day(F.col("ingested_at"), pairs.schema["ingested_at"].dataType)
        return sk.daily_partner_sketches(pairs.select(day.alias("day"), "a", "b").dropna(subset=["day"]))

    sketches = build.stored("side", "daily_partner_sketches", sketch)
    first = lambda unit: F.trunc("day", unit)
    months = sketches.select(first("month").alias("first_day"), F.last_day("day").alias("last_day"))
    years = sketches.select(first("year").alias("first_day"), F.date_sub(F.add_months(first("year"), 12), 1).alias("last_day"))
    return sk.partners_in_periods(sketches, months.unionByName(years)).withColumnRenamed("id", "gene_id")


def mapping_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    outputs = {
        "jensenlab": build.edge("jensenlab_target_disease"),
        "human_interactome": build.edge("human_interactome_target_target"),
        "pathwaycommons": build.edge("pathwaycommons_target_target"),
        "string": build.edge("string_target_target"),
    }
    return rp.mapping_coverage(**_mapping_inputs(build), outputs=outputs)


def uniprot_gene_links(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    return rp.uniprot_gene_links(build.raw("uniprot_entries"), build.raw("gene_info"))


def ttd_gene_disease_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    return rp.ttd_gene_disease_edges(build.edge("ttd_target_disease_corrected"), build.raw("uniprot_entries"),
                                     build.raw("gene_info"))


def one_way_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.one_way_links(edge_build(spark, source_dir).raw("string_links"))


def screen_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.screen_overlap(edge_build(spark, source_dir).raw("screen_pairs"))


def resource_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the interaction resources agree: gene pairs each holds and shares."""
    return rp.resource_overlap(gene_gene_edges(spark, source_dir))


# -- scans and exports ------------------------------------------------------------------

ASSOCIATION_SCAN_COLUMNS = ["gene_nid", "disease_nid", "score", "source"]
ASSOCIATION_SCAN_FILTER = [
    [("score", ">=", 0.5), ("source", "=", "CURATED")],
    [("association_type", "=", "CausalMutation")],
]


def disgenet_filtered_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chosen columns of the association snapshot under an OR-of-AND filter."""
    build = edge_build(spark, source_dir)
    return scan_parquet(spark, build.raw_path("disgenet_network"), ASSOCIATION_SCAN_COLUMNS,
                        ASSOCIATION_SCAN_FILTER)


def snapshot_tsv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the snapshot tables as tab-separated text and read the associations back."""
    build = edge_build(spark, source_dir)
    text = EdgeBuild(spark, source_dir, warehouse=build.warehouse.sub("text-export"), reuse=build.reuse)
    text.export_snapshot(fmt="tsv")
    return text.snapshot("disgenet_network")


def run_named_step(spark: SparkSession, source_dir: str, stage: str = "1_tt",
                   step: str = "string_target_target") -> DataFrame:
    """Run one job by stage and step name (default: the protein network edges)."""
    return edge_build(spark, source_dir).run_step(stage, step)


# -- the gene interaction graph -----------------------------------------------------------

SEED_GENE = 1


def _gene_graph(build: EdgeBuild) -> tuple[DataFrame, DataFrame]:
    edges = _gene_gene_edges(build)
    vertices = build.stored("side", "gene_graph_vertices", lambda: gr.simple_graph(edges)[0])
    links = build.stored("side", "gene_graph_links", lambda: gr.simple_graph(edges)[1])
    return vertices, links


def interaction_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the gene graph, labelled by their smallest gene id."""
    vertices, links = _gene_graph(edge_build(spark, source_dir))
    comp = gr.connected_components(vertices, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("gene_id"), F.col("component").alias("component_id"), "component_size"
    )


def gene_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of every linked gene on the undirected gene graph."""
    _, links = _gene_graph(edge_build(spark, source_dir))
    return gr.pagerank(links).select(F.col("id").alias("gene_id"), "pagerank")


def seed_gene_hops(spark: SparkSession, source_dir: str, seed: int = SEED_GENE) -> DataFrame:
    """Least number of links from the seed gene to every reachable gene."""
    _, links = _gene_graph(edge_build(spark, source_dir))
    return gr.hops_from(links, seed).select(F.col("id").alias("gene_id"), "hops")


def gene_core_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    vertices, links = _gene_graph(edge_build(spark, source_dir))
    return gr.core_numbers(vertices, links).select(F.col("id").alias("gene_id"), F.col("core").alias("core_number"))


def gene_core_numbers_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core numbers by peeling in rounds, with neighbour counts by which a plain query can prove them."""
    vertices, links = _gene_graph(edge_build(spark, source_dir))
    return gr.peeling(vertices, links).select(
        F.col("id").alias("gene_id"), F.col("core").alias("core_number"), F.col("round").alias("peel_round"), "core_neighbours", "later_neighbours")


def gene_triangles(spark: SparkSession, source_dir: str) -> DataFrame:
    vertices, links = _gene_graph(edge_build(spark, source_dir))
    return gr.triangle_counts(vertices, links).select(F.col("id").alias("gene_id"), "triangles", "neighbours")


def gene_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Communities by label propagation, with each community's size."""
    vertices, links = _gene_graph(edge_build(spark, source_dir))
    labels = gr.label_propagation(vertices, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("gene_id"), F.col("label").alias("community_id"), "community_size"
    )


def disease_module_walk(spark: SparkSession, source_dir: str, disease_id: str | None = None,
                        restart: float = 0.3) -> DataFrame:
    """Genes ranked by a random walk with restart from one disease's known genes.

    Without ``disease_id`` the disease linked to the most distinct genes
    (ties: smallest id) is used. Returns every linked gene with its visit
    score, its rank and whether it is a known gene of the disease.
    """
    build = edge_build(spark, source_dir)
    gde = _gene_disease_edges(build).where(F.col("gene_id").isNotNull() & F.col("disease_id").isNotNull())
    if disease_id is None:
        top = (
            gde.groupBy("disease_id").agg(F.count_distinct("gene_id").alias("n"))
            .orderBy(F.col("n").desc(), F.col("disease_id").asc())
            .limit(1)
            .first()
        )
        if top is None:
            return spark.createDataFrame([], "disease_id string, gene_id bigint, score double, rank bigint, known boolean")
        disease_id = top["disease_id"]
    known = gde.where(F.col("disease_id") == disease_id).select(F.col("gene_id").alias("id")).distinct()
    _, links = _gene_graph(build)
    scores = gr.random_walk_with_restart(links, known, restart=restart)
    flagged = scores.join(known.withColumn("known", F.lit(True)), "id", "left")
    ranked = running_sum(flagged, [], [F.col("score").desc(), F.col("id").asc()], "rank")
    return ranked.select(
        F.lit(disease_id).alias("disease_id"),
        F.col("id").alias("gene_id"),
        "score",
        "rank",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


# -- approximate summaries ------------------------------------------------------------------

def approx_partner_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct partners per gene (HyperLogLog++, 2% relative std)."""
    inc = gv.incidences(gene_gene_edges(spark, source_dir))
    other = F.when(F.col("other") != F.col("gene_id"), F.col("other"))
    return sk.approx_distinct(inc, ["gene_id"], other, "partners_estimate", rsd=0.02)


def approx_distinct_diseases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct disease ids per gene-disease resource (1% relative std)."""
    edges = gene_disease_edges(spark, source_dir)
    return sk.approx_distinct(edges, ["resource"], F.col("disease_id"), "distinct_diseases_estimate", rsd=0.01)


def _score_values(build: EdgeBuild) -> DataFrame:
    biogrid = build.raw("biogrid_interactions").select(
        F.lit("biogrid").alias("resource"), plain_double(F.col("score")).alias("value")
    )
    return gr_union([
        build.raw("string_links").select(F.lit("string").alias("resource"),
                                         F.col("combined_score").cast("double").alias("value")),
        build.raw("disgenet_network").select(F.lit("disgenet").alias("resource"),
                                             F.col("score").cast("double").alias("value")),
        build.raw("jensen_associations").select(F.lit("jensen").alias("resource"),
                                                F.col("confidence").cast("double").alias("value")),
        biogrid,
    ])


def approx_score_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of each scored source (rank error 1e-4)."""
    values = _score_values(edge_build(spark, source_dir))
    return sk.approx_quantiles(values, "resource", "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])


HEAVY_SHARE = 0.01


def heavy_partner_genes(spark: SparkSession, source_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Genes present in at least ``share`` of all gene-gene edge rows.

    Counts per gene are exact (a map-side-combined count), which is both
    cheaper than a sketch here and within any stated error.
    """
    edges = gene_gene_edges(spark, source_dir)
    total = edges.count()
    if total == 0:
        return spark.createDataFrame([], "gene_id bigint, share_estimate double")
    ends = edges.select(F.explode(F.array_distinct(F.array("gene_id_1", "gene_id_2"))).alias("gene_id"))
    counts = ends.where(F.col("gene_id").isNotNull()).groupBy("gene_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("gene_id", (F.col("n") / F.lit(float(total))).alias("share_estimate")).where(
        F.col("share_estimate") >= share
    )


def similar_partner_genes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gene pairs whose neighbour sets overlap with Jaccard >= 0.7 (banded MinHash)."""
    _, links = _gene_graph(edge_build(spark, source_dir))
    pairs = sk.similar_neighbourhoods(links, min_neighbours=3, threshold=0.7)
    return pairs.select(F.col("a").alias("gene_a"), F.col("b").alias("gene_b"), F.col("jaccard").alias("jaccard_estimate"))


# -- streaming ----------------------------------------------------------------------------

def _runner(build: EdgeBuild) -> st.StreamRunner:
    return st.StreamRunner(build.spark, stream_warehouse(build.spark, build.source_dir))


def daily_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    sources = {
        "biogrid": build.raw_path("biogrid_interactions"),
        "pathway": build.raw_path("pathway_interactions"),
        "jensen": build.raw_path("jensen_associations"),
    }
    return st.daily_arrivals(_runner(build), sources)


def biogrid_stream_best_score(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    return st.biogrid_best_score(_runner(build), build.raw_path("biogrid_interactions"))


def screen_stream_mapped_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    return st.screen_mapped_pairs(_runner(build), build.raw_path("screen_pairs"), build.gene_map())


def jensen_stream_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    return st.jensen_edges(_runner(build), build.raw_path("jensen_associations"), build.aliases())


def pathway_stream_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    build = edge_build(spark, source_dir)
    return st.pathway_edges(_runner(build), build.raw_path("pathway_interactions"), build.lookup("entrez_genes"))


# -- learned models ---------------------------------------------------------------------

def string_support_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a network-linked gene pair has a curated record, from channel scores.

    The fitted weights are stored in the side zone next to the scores.
    """
    build = edge_build(spark, source_dir)

    def fit() -> DataFrame:
        # Fitting and scoring both read the examples, so they are joined once and stored.
        examples = build.stored("side", "string_support_examples", lambda: md.string_support_examples(
            build.raw("string_links"), build.crosswalk(), build.edge("biogrid_target_target_corrected")))
        scored, weights = md.fit_support_model(examples)
        build.warehouse.write(weights, "side", "string_support_model_weights")
        return scored

    return build.stored("side", "string_support_model_scores", fit)


def gene_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """A unit vector per linked gene, from its gene and disease neighbourhoods."""
    build = edge_build(spark, source_dir)

    def embed() -> DataFrame:
        vectors = md.neighbourhood_vectors(md.walk_graph(_gene_gene_edges(build), _gene_disease_edges(build)))
        genes = vectors.where(F.col("token").startswith("g:"))
        return genes.select(F.expr("substring(token, 3)").cast("long").alias("gene_id"), "vector")

    return build.stored("side", "gene_embeddings", embed)


def disease_gene_prioritisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate genes ranked per disease; the method's measured AUC is stored as a side table."""
    build = edge_build(spark, source_dir)

    def rank() -> DataFrame:
        known = _gene_disease_edges(build).where(F.col("gene_id").isNotNull() & F.col("disease_id").isNotNull())
        ranked, metrics = md.prioritise_genes(_gene_graph(build)[1], known)
        build.warehouse.write(metrics, "side", "disease_gene_prioritisation_metrics")
        return ranked

    return build.stored("side", "disease_gene_prioritisation", rank)


def disease_pathway_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pathways that share genes with each disease, and how likely chance alone would share as many."""
    build = edge_build(spark, source_dir)
    return rp.disease_pathway_enrichment(_gene_disease_edges(build), build.lookup("entrez_genes"), build.raw("pathway_interactions"))


# -- exports -----------------------------------------------------------------------------

def disease_id_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disease ids of all gene-disease resources in one vocabulary, grouped into concepts."""
    build = edge_build(spark, source_dir)

    def crosswalk() -> DataFrame:
        names = de.disease_names(build.lines(), build.raw("disgenet_diseases"), build.raw("jensen_associations"),
                                 build.edge("ttd_target_disease_corrected"))
        return ex.disease_id_crosswalk(_gene_disease_edges(build), build.raw("disease_terms"), names)

    return build.stored("side", "disease_id_crosswalk", crosswalk)


def harmonised_gene_disease_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """One stored edge per gene and disease concept, with the resources that support it."""
    build = edge_build(spark, source_dir)
    return build.stored("edge", "harmonised_gene_disease_edges", lambda: ex.harmonised_gene_disease_edges(
        _gene_disease_edges(build), ttd_gene_disease_edges(spark, source_dir), disease_id_crosswalk(spark, source_dir)))


def disease_resource_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the gene-disease resources agree once disease ids share one vocabulary."""
    build = edge_build(spark, source_dir)
    return rp.disease_resource_overlap(_gene_disease_edges(build), disease_id_crosswalk(spark, source_dir))


def graph_load_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write node and relationship files for a graph database bulk import.

    One folder per node label or relationship type holds tab-separated rows
    in ``data`` and the typed column names in ``header``. Returns one row per
    file set: its name, kind, row count and location.
    """
    build = edge_build(spark, source_dir)
    tables = ex.graph_load_tables(
        gv.gene_nodes(build.lookup("entrez_genes")),
        build.lookup("uniprot_proteins"),
        _gene_gene_edges(build),
        _gene_disease_edges(build),
        rp.uniprot_gene_links(build.raw("uniprot_entries"), build.raw("gene_info")),
    )

    def write(name: str, df: DataFrame) -> tuple[str, str, int, str]:
        path = f"{build.warehouse.table_dir('side', f'graph_load_{name}')}/{uuid.uuid4().hex}"
        return name, "nodes" if name.startswith("nodes") else "relationships", write_import_files(df, path), path

    rows = build.run_together([lambda n=n, df=df: write(n, df) for n, df in tables.items()], build.jobs_at_once[1])
    return spark.createDataFrame(rows, "file_set string, kind string, row_count bigint, location string")

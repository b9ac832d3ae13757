"""Physical plans: no Python evaluation, no cartesian products, pushed-down scans."""

import pytest

from edgeforge.plans import disease_edges as de
from edgeforge.plans import gene_edges as ge
from edgeforge.plans import lookups as lk
from edgeforge.plans.build import EdgeBuild
from edgeforge.plans.reports import one_way_links


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def build(spark, small_dir):
    return EdgeBuild(spark, small_dir)


def core_plans(build):
    raw, lines = build.raw, build.lines
    genes = build.lookup("entrez_genes")
    return {
        "entrez_genes": lk.entrez_genes(raw("gene_info"), lk.hgnc_lookup(lines()), raw("gene_accessions")),
        "ctd": de.ctd_target_disease(lines()),
        "ttd": de.ttd_target_disease(lines()),
        "jensen": de.jensenlab_target_disease(raw("jensen_associations"), build.aliases()),
        "biogrid": ge.biogrid_target_target(raw("biogrid_interactions")),
        "biogrid_corrected": ge.biogrid_target_target_corrected(raw("biogrid_interactions")),
        "interactome": ge.human_interactome_target_target(raw("screen_pairs"), lk.ensembl_gene_map(genes)),
        "string": ge.string_target_target(raw("string_links"), build.crosswalk()),
    }


def test_no_python_and_no_cartesian(build):
    for name, df in core_plans(build).items():
        plan = plan_of(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, f"{name} uses {bad}"


def test_scans_are_pruned_and_filtered(build):
    plan = plan_of(ge.biogrid_target_target(build.raw("biogrid_interactions")))
    assert "PushedFilters: [IsNotNull(organism_a), IsNotNull(organism_b), EqualTo(organism_a,9606)" in plan
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_one_way_links(spark):
    rows = [("a", "b"), ("b", "a"), ("a", "b"), ("a", "c"), ("a", "c"), ("d", "a"), ("e", "e"), ("a", None), (None, "a"), ("A", "a")]
    found = one_way_links(spark.createDataFrame(rows, "protein1 string, protein2 string"))
    assert sorted(map(tuple, found.collect())) == [("A", "a", 1), ("a", "c", 2), ("d", "a", 1)]

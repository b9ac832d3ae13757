"""Sums over common keys against a plain count, and the jobs that rest on them."""

import random

import pytest
from edgeforge.plans import reports as rp


def test_shared_genes_are_counted_where_they_meet(spark):
    edges = spark.createDataFrame([("D1", 1), ("D1", 2), ("D2", 2), (None, 1)], "disease_id string, gene_id long")
    genes = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "gene_symbol string, gene_id long")
    pathways = spark.createDataFrame([("A", "B", "p;q"), ("C", "x", "q;")], "participant_a string, participant_b string, pathway_names string")
    found = rp.disease_pathway_enrichment(edges, genes, pathways)
    got = {(r.disease_id, r.pathway): (r.shared_genes, r.disease_genes, r.pathway_genes, round(r.p_value, 9)) for r in found.collect()}
    assert got == {("D1", "p"): (2, 2, 2, round(1 / 3, 9)), ("D1", "q"): (2, 2, 3, 1.0),
                   ("D2", "p"): (1, 1, 2, round(2 / 3, 9)), ("D2", "q"): (1, 1, 3, 1.0)}
    # One row for each shared gene would be far more than the result, so none is sent on.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[:plan.index("MapInArrow")] and "Aggregate" not in plan[:plan.index("MapInArrow")]

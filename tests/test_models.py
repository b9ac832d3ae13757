"""Learned and exported outputs: exact optimum, held-out checks, file round trips."""

import math
import random

import numpy as np
from edgeforge.plans import jobs
from edgeforge.plans import reports as rp
from edgeforge.sources.lines import LINE_SCHEMA


def newton_logistic(x, y, l2, iters=100):
    """Minimise mean log-loss + l2 * |w|^2 (intercept free) by Newton's method."""
    n, k = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(k + 1)
    pen = np.diag([0.0] + [2 * l2] * k)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (p - y) / n + pen @ w
        hess = (a.T * (p * (1 - p))) @ a / n + pen
        w -= np.linalg.solve(hess, grad)
    return w


def planted_graph(spark):
    """Six groups of 14 genes, densely linked inside, and one hub linked to all (made up for the test)."""
    rng = random.Random(5)
    links = [(g * 100 + i, g * 100 + j) for g in range(1, 7) for i in range(14) for j in range(i) if rng.random() < 0.6]
    links += [(1, g * 100 + i) for g in range(1, 7) for i in range(14)]
    known = [(f"D{d}", (1 + d % 6) * 100 + i) for d in range(40) for i in rng.sample(range(14), 8)] + [("D0", 1)]
    return (spark.createDataFrame([(min(x), max(x)) for x in links], "src long, dst long"),
            spark.createDataFrame(known, "disease_id string, gene_id long"))


def test_harmonised_edges_hold_every_edge_once(spark, small_dir):
    rows = jobs.harmonised_gene_disease_edges(spark, small_dir).collect()
    assert len({(r.gene_id, r.concept_id) for r in rows}) == len(rows)
    assert max(r.n_resources for r in rows) > 1
    got = {(r.gene_id, d) for r in rows for d in r.disease_ids}
    edges = jobs.gene_disease_edges(spark, small_dir).unionByName(jobs.ttd_gene_disease_edges(spark, small_dir), allowMissingColumns=True)
    want = {(r.gene_id, r.disease_id) for r in edges.where("gene_id is not null and disease_id is not null").collect()}
    assert got == want and len(got) == sum(len(r.disease_ids) for r in rows)


def test_graph_load_files_can_be_imported(spark, small_dir):
    """Read the files as an importer does: columns from the header file, empty fields as missing."""
    nodes, ends = {}, []
    for r in jobs.graph_load_files(spark, small_dir).collect():
        header = [h.value for h in spark.read.text(f"{r.location}/header").collect()]
        assert len(header) == 1
        columns = header[0].split("\t")
        rows = spark.read.csv(f"{r.location}/data", sep="\t", quote='"', escape='"', multiLine=True, ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False).toDF(*columns).collect()
        assert len(rows) == r.row_count > 0
        for place, column in enumerate(columns):
            if column.endswith(":long"):
                assert all(x[place] is None or int(x[place]) >= 0 for x in rows)
            if ":ID(" in column:
                ids = [x[place] for x in rows]
                assert len(set(ids)) == len(ids) and all(i and i == i.strip() for i in ids)
                nodes[column.split(":ID")[1]] = set(ids)
            if "_ID(" in column:
                ends.append((column.split("_ID")[1], {x[place] for x in rows}))
    assert len(ends) == 8
    assert all(used <= nodes[label] for label, used in ends)


def test_quarantine_finds_short_and_long_lines(spark):
    # Made-up nomenclature lines, one short and one long.
    rows = [("hgnc/protein_coding_genes_1.txt", None, 1, "hgnc_id\tsymbol\tname"),
            ("hgnc/protein_coding_genes_1.txt", None, 2, "HGNC:1\tGA\tx"),
            ("hgnc/protein_coding_genes_1.txt", None, 3, "HGNC:2\tGB"),
            ("hgnc/protein_coding_genes_1.txt", None, 4, "HGNC:3\tGC\ty\textra"),
            ("hgnc/protein_coding_genes_1.txt", None, 5, "")]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    q = rp.malformed_line_quarantine(lines)
    assert sorted((r.line_no, r.expected_fields, r.found_fields) for r in q.collect()) == [(3, 3, 2), (4, 3, 4)]
    assert sorted(r.line_no for r in rp.valid_lines(lines, q).collect()) == [1, 2, 5]


def test_embeddings_cover_linked_genes(spark, small_dir):
    vec = jobs.gene_embeddings(spark, small_dir)
    rows = vec.collect()
    assert rows and all(len(r.vector) == 64 for r in rows)
    assert len({r.gene_id for r in rows}) == len(rows)

"""Hand-derived examples of each job, including the legacy default modes.

All identifiers and values are made up for the tests.
"""

from collections import Counter

from pyspark.sql import functions as F

from edgeforge.plans import disease_edges as de
from edgeforge.plans import gene_edges as ge
from edgeforge.plans import lookups as lk

LINE_SCHEMA = "file_name string, member string, line_no long, line string"
GENE_INFO_SCHEMA = (
    "tax_id long, gene_id long, symbol string, locus_tag string, synonyms string, dbxrefs string, "
    "chromosome string, map_location string, description string, type_of_gene string, full_name string, "
    "other_designations string, modification_date string"
)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def lines_of(spark, files):
    rows = []
    for name, member, text_lines in files:
        rows += [(name, member, i, v) for i, v in enumerate(text_lines, start=1)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def gene_fixture(spark):
    info = spark.createDataFrame([
        (9606, 1, "GA", "-", "A1|A2", "MIM:7|Ensembl:E1", "1", "1p", "alpha", "protein-coding", "alpha", "-", "2026"),
        (9606, 2, "GB", "-", "B1", "Ensembl:E2|ENSEMBL:E3", "2", "2q", "-", "protein-coding", "-", "-", "2026"),
        (9606, 3, "GC", "-", "-", "MIM:9", "3", "3p", "gamma", "protein-coding", "gamma", "g", "2026"),
    ], GENE_INFO_SCHEMA)
    hgnc = lines_of(spark, [("hgnc/protein_coding_genes_1.txt", None, ["hgnc_id\tsymbol\tname", "HGNC:1\tGA\tx"])])
    acc = spark.createDataFrame([
        (9606, 1, "NP_9.1", 1), (9606, 1, "NP_2.1", 2), (9606, 1, "NP_9.1", 3), (9606, 2, "-", 4), (10090, 2, "NP_5.1", 5),
    ], "tax_id long, gene_id long, protein_accession string, line_no long")
    return lk.entrez_genes(info, lk.hgnc_lookup(hgnc), acc)


def test_entrez_genes_example(spark):
    got = bag(gene_fixture(spark).select("gene_id", "gene_symbol", "alternative_symbols", "synonym",
                                         "ensembl_id", "hgnc_id", "protein_accession"))
    assert got == Counter({
        (1, "GA", "A1;A2", "alpha|-", "Ensembl:E1", "HGNC:1", "NP_9.1|NP_2.1"): 1,
        (2, "GB", "B1", "-|-", "Ensembl:E2", None, None): 1,
        (2, "GB", "B1", "-|-", "ENSEMBL:E3", None, None): 1,
    })


def test_jensen_rounding_and_aliases(spark):
    genes = gene_fixture(spark)
    assoc = spark.createDataFrame([
        ("textmining", "GA", 2.5), ("textmining", "NP_2.1", 3.5), ("textmining", "B1", 0.5), ("textmining", "A1", 1.2),
    ], "channel string, gene_symbol string, confidence double").select(
        "channel", "gene_symbol", F.lit("S").alias("source"), F.lit(None).cast("string").alias("evidence_type"),
        "confidence", F.lit("DOID:1").alias("disease_id"))
    out = de.jensenlab_target_disease(assoc, lk.gene_alias_table(genes)).select("gene_symbol", "confidence", "gene_id")
    assert bag(out) == Counter({("GA", 2, 1): 1, ("NP_2.1", 4, 1): 1, ("B1", 0, 2): 2, ("A1", 1, None): 1})
    fixed = de.jensenlab_target_disease(assoc, lk.gene_alias_table(genes, corrected=True))
    assert ("A1", 1, 1) in bag(fixed.select("gene_symbol", "confidence", "gene_id"))


def _ttd_lines(spark):
    pre = [f"preamble {i}" for i in range(1, 23)]
    disease = pre + [
        "T1\tTARGETID\tT1", "T1\tTARGNAME\tKinase", "T1\tINDICATI\tApproved\tPain [ICD-11: MG30-MG3Z]",
        "T1\tINDICATI\tPhase 2\tGout [ICD-11: FA25]", "", "T2\tTARGETID\tT2", "T2\tINDICATI\tPhase 1\tRash",
        "T3\tINDICATI\tPhase 1\tOrphan",
    ]
    proteins = pre + ["T1\tUNIPROID\tP1; P2"]
    return lines_of(spark, [("ttd/target_disease_1.txt", None, disease), ("ttd/target_uniprot_1.txt", None, proteins)])


def test_ttd_pairs_every_phase_with_every_label(spark):
    lines = _ttd_lines(spark)
    default = bag(de.ttd_target_disease(lines))
    assert sum(default.values()) == 12 + 1
    assert default[(None, None, "ICD11_Rash", "Rash", "Phase 1")] == 1
    assert default[(" P2", "Kinase", "ICD11_FA25", "Gout", "Approved")] == 1
    corrected = bag(de.ttd_target_disease(lines, corrected=True))
    assert sum(corrected.values()) == 6 + 1
    assert corrected[(" P2", "Kinase", "ICD11_FA25", "Gout", "Approved")] == 0
    assert corrected[("P1", "Kinase", "ICD11_MG3Z", "Pain", "Approved")] == 1


def _biogrid(spark):
    pairs = [((1, 2), ["0.2", "0.9"]), ((2, 1), ["0.5"]), ((1, 3), ["1", "1", "3"]), ((1, 4), ["-"]),
             ((1, 5), ["9", "10"]), ((None, 6), ["1"])]
    rows, i = [], 0
    for (a, b), scores in pairs:
        for s in scores:
            i += 1
            rows.append((i, a, b, f"pm{i}", 9606, 9606, s, "-", "BIOGRID"))
    rows.append((99, 1, 2, "pm99", 10090, 9606, "0.0", "-", "BIOGRID"))
    return spark.createDataFrame(rows, "interaction_id long, entrez_gene_a long, entrez_gene_b long, pubmed_id string, "
                                       "organism_a long, organism_b long, score string, qualifications string, "
                                       "source_database string")


def test_biogrid_default_keeps_sole_text_minimum(spark):
    got = {(r.gene_id_1, r.gene_id_2): r.score for r in ge.biogrid_target_target(_biogrid(spark)).collect()}
    assert got == {(1, 2): "0.2", (2, 1): "0.5", (1, 5): "10"}


def test_biogrid_corrected_keeps_numeric_maximum(spark):
    got = {(r.gene_id_1, r.gene_id_2): r.score for r in ge.biogrid_target_target_corrected(_biogrid(spark)).collect()}
    assert got == {(1, 2): "0.9", (2, 1): "0.5", (1, 3): "3", (1, 4): None, (1, 5): "10"}


def test_biogrid_ranks_take_highest_rank_of_tie(spark):
    got = sorted((r.gene_id_2, r.score, r.score_rank) for r in ge.biogrid_pair_ranks(_biogrid(spark)).collect()
                 if r.gene_id_1 == 1 and r.gene_id_2 == 3)
    assert got == [(3, "1", 2), (3, "1", 2), (3, "3", 3)]


def test_edge_mappings(spark):
    genes = gene_fixture(spark)
    screens = spark.createDataFrame([("s1", "E1", "E2"), ("s1", "E1", "E9"), ("s2", "E1", "E2"), ("s2", "E1", "E3"),
                                     ("s2", "E2", "E1")], "screen string, ensembl_id_1 string, ensembl_id_2 string")
    hi = bag(ge.human_interactome_target_target(screens, lk.ensembl_gene_map(genes)).select("gene_id_1", "gene_id_2"))
    assert hi == Counter({(1, 2): 2, (2, 1): 1})
    pw = spark.createDataFrame([("GA", "GB"), ("GA", "GC"), ("A1", "GB")], "participant_a string, participant_b string")
    pw = pw.select("participant_a", F.lit("t").alias("interaction_type"), "participant_b",
                   F.lit("db").alias("interaction_data_source"), F.lit("").alias("interaction_pubmed_id"))
    out = ge.pathwaycommons_target_target(pw, genes)
    assert bag(out.select("gene_id_1", "gene_id_2", "pubmed_evidence")) == Counter({(1, 2, None): 2})
    proteins = spark.createDataFrame([("GA", "P1"), ("GB", "P2")], "gene_symbol string, string_id string")
    links = spark.createDataFrame([("9606.P1", "9606.P2", 700)], "protein1 string, protein2 string, combined_score long")
    st = ge.string_target_target(links, lk.gene_string_crosswalk(genes, proteins))
    assert bag(st) == Counter({(1, 2, 700): 2})


def test_small_cases(spark):
    lines = lines_of(spark, [("string/protein_info_1.txt", None, ["#string_protein_id\tpreferred_name", "9606.P1\tGA", "P2\tGB"])])
    assert bag(lk.string_proteins(lines)) == Counter({("GA", "P1"): 1, ("GB", "P2"): 1})
    entries = spark.createDataFrame([("Q1", "n", "p", "reviewed", 5, "GA", "")],
                                    "entry string, entry_name string, protein_names string, reviewed string, "
                                    "length long, gene_names_primary string, pathway string")
    assert lk.uniprot_proteins(entries).first()["pathway"] == ""
    snap = spark.createDataFrame([(1, "NA"), (2, "DNA repair"), (3, "na")], "k long, t string")
    assert sorted(tuple(r) for r in lk.export_snapshot_table(snap).collect()) == [(1, None), (2, None), (3, "na")]
    assert sorted(tuple(r) for r in lk.export_snapshot_table(snap, corrected=True).collect()) == [
        (1, None), (2, "DNA repair"), (3, "na")]
    pre = [f"# c{i}" for i in range(1, 28)]
    ctd = pre + ["# GeneSymbol\tGeneID\tDiseaseID\tDirectEvidence\tPubMedIDs", "#",
                 "GA\t1\tMESH:D1\tmarker\t1|2", "GB\t2\tMESH:D2\t\t3"]
    ctd_lines = lines_of(spark, [("ctd/genes_diseases_1.tsv", None, ctd)])
    assert bag(de.ctd_target_disease(ctd_lines)) == Counter({(1, "MESH:D1", "marker", "1|2"): 1})
    assert bag(de.ctd_target_disease(ctd_lines, corrected=True)) == Counter({(1, "MESH_D1", "marker", "1|2"): 1})
    psy = lines_of(spark, [
        ("psygenet/a.tar.gz", "psygenet_v02.txt", ["GeneId\tDisease_Id\tPsychiatricDisorder\tNumber_of_Abstracts\t"
                                                   "Number_of_AbstractsValidated\tScore", "7\tumls:C1\tX\t3\t1\t0.5"]),
        ("psygenet/a.tar.gz", "README.txt", ["GeneId\tDisease_Id", "8\tumls:C2"]),
    ])
    assert bag(de.psygene_target_disease(psy)) == Counter({(7, "X", 3, 1, 0.5, "UMLS_C1"): 1})


def test_resource_overlap_counts_unordered_pairs_once(spark):
    from edgeforge.plans import reports as rp

    # Made-up edges: a reversed pair, a repeated row, a null end and a
    # resource that shares nothing.
    edges = spark.createDataFrame([
        ("r1", 1, 2), ("r1", 1, 2), ("r1", 2, 3), ("r1", None, 4),
        ("r2", 2, 1), ("r2", 3, 2), ("r2", 5, 6),
        ("r3", 7, 8),
    ], "resource string, gene_id_1 long, gene_id_2 long")
    got = {(r.resource_a, r.resource_b): (r.pairs_a, r.pairs_b, r.shared, r.jaccard)
           for r in rp.resource_overlap(edges).collect()}
    assert got == {
        ("r1", "r2"): (2, 3, 2, 2 / 3),
        ("r1", "r3"): (2, 1, 0, 0.0),
        ("r2", "r3"): (3, 1, 0, 0.0),
    }


def test_pairwise_overlap_matches_brute_force(spark):
    import itertools
    import random

    from edgeforge.operators.records import pairwise_overlap

    rng = random.Random(7)
    rows = [(rng.choice("abcde"), rng.randint(0, 6), rng.choice([None, 0, 1])) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, k1 long, k2 long")
    sets = {}
    for g, k1, k2 in rows:
        sets.setdefault(g, set()).add((k1, k2))
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = {k for k in sets[a] & sets[b] if None not in k}
        want[(a, b)] = (len(sets[a]), len(sets[b]), len(both))
    got = {(r.group_a, r.group_b): (r.size_a, r.size_b, r.shared)
           for r in pairwise_overlap(df, "g", ["k1", "k2"]).collect()}
    assert got == want


def test_disease_resource_overlap_compares_concepts(spark):
    from edgeforge.plans import reports as rp

    # Made-up edges and crosswalk: two vocabularies naming one concept, an
    # unmapped disease id and a null gene.
    edges = spark.createDataFrame([
        ("ra", 1, "MESH:D1"), ("ra", 1, "MESH:D1"), ("ra", 2, "MESH:D2"), ("ra", None, "MESH:D2"),
        ("rb", 1, "OMIM:7"), ("rb", 3, "OMIM:9"),
    ], "resource string, gene_id long, disease_id string")
    crosswalk = spark.createDataFrame([
        ("ra", "MESH:D1", "C1"), ("ra", "MESH:D2", "C2"), ("rb", "OMIM:7", "C1"),
    ], "resource string, disease_id string, concept_id string")
    rows = rp.disease_resource_overlap(edges, crosswalk).collect()
    assert [tuple(r) for r in rows] == [("ra", "rb", 2, 1, 1, 0.5)]

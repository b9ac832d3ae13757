"""Approximate summaries stay within their stated error of exact answers."""

from collections import defaultdict

from edgeforge.operators import sketches as sk
from edgeforge.plans import jobs
from edgeforge.plans.gene_edges import dated_gene_pairs


def test_partner_estimates(spark, medium_dir):
    exact = {r.gene_id: r.partners for r in jobs.gene_degree(spark, medium_dir).collect()}
    est = {r.gene_id: r.partners_estimate for r in jobs.approx_partner_counts(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    for g, p in exact.items():
        assert abs(est[g] - p) <= (1 if p < 10 else 0.1 * p)


def test_quartiles_are_members_within_rank_error(spark):
    values = [float(v) for v in list(range(1000)) + [5] * 300 + [None] * 10 if v is not None]
    df = spark.createDataFrame([("r", v) for v in values] + [("r", None)], "resource string, value double")
    row = sk.approx_quantiles(df, "resource", "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).first()
    n = len(values)
    for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        assert v in values
        assert sum(x < v for x in values) / n <= q + 0.01
        assert sum(x <= v for x in values) / n >= q - 0.01


def test_heavy_partners_match_exact_shares(spark, small_dir):
    edges = jobs.gene_gene_edges(spark, small_dir).collect()
    counts = defaultdict(int)
    for r in edges:
        for g in {r.gene_id_1, r.gene_id_2}:
            counts[g] += 1
    want = {g for g, c in counts.items() if c / len(edges) >= 0.01}
    got = {r.gene_id for r in jobs.heavy_partner_genes(spark, small_dir).collect()}
    assert got == want


def test_partners_of_any_period_come_from_daily_sketches(spark, medium_dir):
    got = jobs.partner_counts_by_period(spark, medium_dir).collect()
    build = jobs.edge_build(spark, medium_dir)
    pairs = dated_gene_pairs(build.raw("biogrid_interactions"), build.raw("pathway_interactions"), build.lookup("entrez_genes")).collect()
    want = defaultdict(set)
    for when, a, b in pairs:
        for period in (when.strftime("%Y-%m"), when.strftime("%Y")):
            want[period, a] |= {b} - {a}
            want[period, b] |= {a} - {b}
    found = {(r.first_day.strftime("%Y-%m" if r.first_day.month == r.last_day.month else "%Y"), r.gene_id): r.partners_estimate for r in got}
    assert set(found) == set(want) and len(found) == len(got)
    assert all(abs(found[k] - len(want[k])) <= 0.05 * len(want[k]) for k in want)


def test_sets_that_share_only_hubs_are_no_candidates(spark):
    # Two hubs and one neighbour of its own each: an index of 0.5. The last two sets have 8 of 9 neighbours in common.
    sets = {i: [1, 2, 1_000 + i] for i in range(10, 210)} | {300: [*range(3_000, 3_008)], 301: [*range(3_000, 3_009)]}
    rows = spark.createDataFrame([(i, len(s), x) for i, s in sets.items() for x in s], "src long, deg long, dst long")
    found = {(r.a, r.b) for r in sk.candidate_pairs(rows, 0.7, bands=20, rows=4).collect()}
    assert (300, 301) in found and len(found) < 1_000

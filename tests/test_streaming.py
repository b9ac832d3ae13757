"""Streaming jobs equal their batch jobs and resume without repeating rows."""

import os
import tempfile

from bags import spark_bag
from edgeforge.plans import gene_edges as ge
from edgeforge.plans.build import EdgeBuild
from edgeforge.plans.warehouse import Warehouse
from edgeforge.streaming import jobs as st


def test_stream_in_several_files_resumes_exactly(spark, small_dir):
    inbox = tempfile.mkdtemp(prefix="edgeforge-test-inbox-")
    raw = spark.read.parquet(os.path.join(small_dir, "biogrid_interactions.parquet"))
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=7)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="edgeforge-test-wh-"))
    runner = st.StreamRunner(spark, wh)
    parts[0].write.parquet(os.path.join(inbox, "a"))
    st.biogrid_best_score(runner, os.path.join(inbox, "*"))
    parts[1].write.parquet(os.path.join(inbox, "b"))
    parts[2].write.parquet(os.path.join(inbox, "c"))
    out = st.biogrid_best_score(runner, os.path.join(inbox, "*"))
    assert spark_bag(out) == spark_bag(ge.biogrid_target_target_corrected(raw))
    again = st.biogrid_best_score(runner, os.path.join(inbox, "*"))
    assert spark_bag(again) == spark_bag(out)


def test_appended_edges_not_repeated_on_rerun(spark, small_dir):
    build = EdgeBuild(spark, small_dir, warehouse=Warehouse(spark, tempfile.mkdtemp(prefix="edgeforge-test-wh-")))
    runner = st.StreamRunner(spark, build.warehouse)
    path = build.raw_path("pathway_interactions")
    first = st.pathway_edges(runner, path, build.lookup("entrez_genes"))
    n = first.count()
    second = st.pathway_edges(runner, path, build.lookup("entrez_genes"))
    assert second.count() == n
    want = ge.pathwaycommons_target_target(build.raw("pathway_interactions"), build.lookup("entrez_genes"))
    assert spark_bag(second) == spark_bag(want)


def test_late_rows_update_their_own_day(spark):
    import datetime as dt

    inbox = tempfile.mkdtemp(prefix="edgeforge-test-inbox-")
    schema = "interaction_id long, ingested_at timestamp_ntz"
    first = [(1, dt.datetime(2026, 1, 1, 10)), (2, dt.datetime(2026, 1, 2, 9))]
    late = [(3, dt.datetime(2026, 1, 1, 23, 59)), (4, dt.datetime(2026, 1, 3, 0, 0))]
    spark.createDataFrame(first, schema).write.parquet(os.path.join(inbox, "a"))
    runner = st.StreamRunner(spark, Warehouse(spark, tempfile.mkdtemp(prefix="edgeforge-test-wh-")))
    st.daily_arrivals(runner, {"biogrid": os.path.join(inbox, "*")})
    spark.createDataFrame(late, schema).write.parquet(os.path.join(inbox, "b"))
    out = st.daily_arrivals(runner, {"biogrid": os.path.join(inbox, "*")})
    got = {(r.resource, str(r.day)): r.row_count for r in out.collect()}
    assert got == {("biogrid", "2026-01-01"): 2, ("biogrid", "2026-01-02"): 1, ("biogrid", "2026-01-03"): 1}

"""Stored tables and stream progress across changed inputs, sessions and long loops."""

import os
import subprocess
import sys
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeforge.operators.graph import core_numbers, hops_from, label_propagation, simple_graph
from edgeforge.plans import jobs
from edgeforge.plans.build import EdgeBuild
from edgeforge.plans.warehouse import KeyedTable, Warehouse
from edgeforge.sources.lines import headed_records
from edgeforge.sources.sinks import read_tsv, write_tsv

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
RUN = """
import sys
from edgeforge.plans import jobs
from edgeforge.session import local_session
spark = local_session(2, shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[1]})
print("ROWS", getattr(jobs, sys.argv[3])(spark, sys.argv[2]).count(), jobs.edge_build(spark, sys.argv[2]).warehouse.is_complete("lookup", "uniprot_proteins"))
"""


def arrivals(folder, first, n):
    """Made-up interaction records in one more file of the table."""
    import pandas as pd

    os.makedirs(f"{folder}/biogrid_interactions.parquet", exist_ok=True)
    rows = range(first, first + n)
    pd.DataFrame({
        "interaction_id": list(rows), "entrez_gene_a": list(rows), "entrez_gene_b": 1, "official_symbol_a": "A", "official_symbol_b": "B",
        "experimental_system": "s", "experimental_system_type": "t", "pubmed_id": "1", "organism_a": 9606, "organism_b": 9606,
        "throughput": "low", "score": "1", "qualifications": "-", "tags": "-", "source_database": "x",
        "ingested_at": pd.Timestamp("2026-01-01"),
    }).astype({"ingested_at": "datetime64[us]"}).to_parquet(f"{folder}/biogrid_interactions.parquet/{uuid.uuid4().hex}.parquet")


def in_new_process(shared, folder, job):
    out = subprocess.run([sys.executable, "-c", RUN, str(shared), str(folder), job], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert "ROWS" in out.stdout, out.stderr[-2000:]
    return out.stdout.split("ROWS ")[1].split()


def test_new_processes_find_stored_tables_and_stream_progress(spark, small_dir, tmp_path):
    folder, shared = tmp_path / "raw", tmp_path / "shared"
    spark.read.parquet(f"{small_dir}/uniprot_entries.parquet").write.parquet(f"{folder}/uniprot_entries.parquet")
    arrivals(folder, 10, 5)
    assert in_new_process(shared, folder, "biogrid_stream_best_score") == ["5", "False"]
    _, stored = in_new_process(shared, folder, "uniprot_proteins")
    assert stored == "True"
    assert in_new_process(shared, folder, "biogrid_stream_best_score")[1] == "True"
    arrivals(folder, 13, 4)
    assert in_new_process(shared, folder, "biogrid_stream_best_score")[0] == "7"


def test_changed_inputs_change_results_within_a_session(spark, small_dir, tmp_path):
    source = spark.read.parquet(f"{small_dir}/uniprot_entries.parquet")
    path = f"{tmp_path}/uniprot_entries.parquet"
    source.limit(3).write.parquet(path)
    assert jobs.uniprot_proteins(spark, str(tmp_path)).count() == 3
    source.limit(4).write.mode("append").parquet(path)
    assert jobs.uniprot_proteins(spark, str(tmp_path)).count() == 7


def test_text_export_keeps_cells_that_look_like_its_null_marker(spark, tmp_path):
    rows = [("\\N", 1), (None, 2), ("\\\\N", 3), ("", 4), ("a\tb\n\"c\"", None)]
    df = spark.createDataFrame(rows, "v string, n long")
    write_tsv(df, f"{tmp_path}/t")
    assert sorted(map(str, read_tsv(spark, f"{tmp_path}/t", df.schema).collect())) == sorted(map(str, df.collect()))


def test_data_lines_are_not_shuffled_to_meet_their_header(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/source_lines.parquet")
    plan = headed_records(lines, header_line=1)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("length", [13])
def test_loops_run_until_they_converge(spark, length):
    """On a path, estimates move by one vertex a round, so an early stop shows."""
    vertices, links = simple_graph(spark.range(length - 1).select(F.col("id").alias("gene_id_1"), (F.col("id") + 1).alias("gene_id_2")))
    assert {r.core for r in core_numbers(vertices, links).collect()} == {1}
    assert hops_from(links, 0).agg(F.max("hops")).first()[0] == length - 1
    labels = {r.id: r.label for r in label_propagation(vertices, links).collect()}
    assert len(labels) == length and labels[0] == labels[1] == 0


def test_an_update_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    table = KeyedTable(Warehouse(spark, str(tmp_path)), "scores", T.StructType.fromDDL("a long, b string, score double"), ["a", "b"])
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([(i, "x", 0.0) for i in range(1000)] + [(None, None, 0.5)], table.schema))
    before = table.places()
    written = table.replace(spark.createDataFrame([(5, "x", 1.0), (7, "new", 2.0)], table.schema))
    after = table.places()
    assert len(written) <= 2 and {b for b in after if after[b] != before.get(b)} == set(written)
    rows = {(r.a, r.b): r.score for r in table.read().collect()}
    assert len(rows) == table.read().count() == 1002 and (rows[5, "x"], rows[7, "new"], rows[6, "x"]) == (1.0, 2.0, 0.0)
    assert table.replace(table.read().limit(0)) == []


def test_jobs_go_on_without_malformed_lines(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/source_lines.parquet")
    # One made-up line has a field too many.
    bad = lines.where("file_name LIKE 'string/%' AND line_no = 2").limit(1).selectExpr("file_name", "member", "900000L AS line_no", "concat(line, '\textra') AS line")
    path = str(tmp_path / "lines.parquet")
    lines.unionByName(bad).write.parquet(path)
    build = EdgeBuild(spark, small_dir, raw_paths={"source_lines": path}, valid_lines_only=True)
    assert [r.line_no for r in build.malformed_lines().where("line_no = 900000").collect()] == [900_000]
    assert build.lines().where("line_no = 900000").count() == 0
    build.export_snapshot()
    assert {r.format for r in build.warehouse.read("side", "snapshot_formats").collect()} == {"parquet"}

"""Stored tables: versions become visible only when complete; restarts resume."""

import os
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from edgeforge.plans.build import STAGE_0_TABLES, STAGE_1_TABLES, EdgeBuild
from edgeforge.plans.warehouse import Warehouse


def test_resume_after_stop_equals_uninterrupted(spark, small_dir):
    base = tempfile.mkdtemp(prefix="edgeforge-test-wh-")
    full = EdgeBuild(spark, small_dir, warehouse=Warehouse(spark, os.path.join(base, "full"))).run_all()
    want = {r.table_name: r.row_count for r in full.collect()}
    assert set(want) == set(STAGE_0_TABLES) | set(STAGE_1_TABLES)

    wh = Warehouse(spark, os.path.join(base, "stopped"))
    first = EdgeBuild(spark, small_dir, warehouse=wh)
    first.lookup("entrez_genes")
    first.edge("biogrid_target_target")
    done = wh.complete_version("lookup", "entrez_genes")
    # A write stopped half-way: files without the committer's marker.
    partial = os.path.join(wh.table_dir("edge", "string_target_target"), "stopped-attempt")
    first.raw("string_links").limit(3).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))

    second = EdgeBuild(spark, small_dir, warehouse=wh)
    got = {r.table_name: r.row_count for r in second.run_all().collect()}
    assert got == want
    assert wh.complete_version("lookup", "entrez_genes") == done
    assert not wh.complete_version("edge", "string_target_target").endswith("stopped-attempt")


def test_stage_one_requires_stage_zero(spark, small_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="edgeforge-test-wh-"))
    try:
        EdgeBuild(spark, small_dir, warehouse=wh).stage_1()
    except RuntimeError:
        return
    raise AssertionError("stage 1 ran without the lookup stage")


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    wh1 = Warehouse(spark, tempfile.mkdtemp(prefix="edgeforge-test-wh-"))
    a = EdgeBuild(spark, small_dir, warehouse=wh1).edge("jensenlab_target_disease")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        wh2 = Warehouse(spark, tempfile.mkdtemp(prefix="edgeforge-test-wh-"))
        b = EdgeBuild(spark, small_dir, warehouse=wh2).edge("jensenlab_target_disease")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_left_lookups_never_lose_rows(spark, odd_dir):
    build = EdgeBuild(spark, odd_dir, warehouse=Warehouse(spark, tempfile.mkdtemp(prefix="edgeforge-test-wh-")))
    assert build.edge("disgenet_target_disease").count() >= build.raw("disgenet_network").count()
    ev = build.raw("jensen_associations").where(F.col("channel").isin("knowledge", "textmining", "experiments"))
    assert build.edge("jensenlab_target_disease").count() >= ev.count()


def test_text_export_reports_format(spark, small_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="edgeforge-test-wh-"))
    build = EdgeBuild(spark, small_dir, warehouse=wh)
    written = build.export_snapshot(fmt="tsv")
    assert set(written.values()) == {"tsv"} and "disgenet_network" in written
    assert build.snapshot("disgenet_network").count() == build.raw("disgenet_network").count()


def test_concurrent_steps_keep_order_and_report_failure(spark, small_dir):
    build = EdgeBuild(spark, small_dir, warehouse=Warehouse(spark, tempfile.mkdtemp(prefix="edgeforge-test-wh-")))
    steps = [lambda n=n: spark.range(n * 10).count() for n in range(6)]
    assert build.run_together(steps, 4) == [0, 10, 20, 30, 40, 50]
    assert build.run_together(steps, 1) == [0, 10, 20, 30, 40, 50]

    finished = []
    lock = threading.Lock()

    def slow(n):
        time.sleep(0.5)
        with lock:
            finished.append(n)
        return n

    def broken():
        raise ValueError("step failed")

    with pytest.raises(ValueError, match="step failed"):
        build.run_together([broken, lambda: slow(1), lambda: slow(2)], 3)
    assert sorted(finished) == [1, 2]

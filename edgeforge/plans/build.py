"""The two-stage build over a folder of raw tables, with stored results.

Stage 0 writes the lookup tables, stage 1 the nine edge tables, each
reading the stored lookups rather than recomputing them. Every table is
written to the warehouse as a new version and read back from storage,
which also cuts the lineage between stages. A table already complete in
the warehouse (same inputs) is not rebuilt, so rerunning a stopped build
finishes it without rewriting finished tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from edgeforge.plans import disease_edges as de
from edgeforge.plans import gene_edges as ge
from edgeforge.plans import lookups as lk
from edgeforge.plans.reports import malformed_line_quarantine, valid_lines
from edgeforge.plans.warehouse import HadoopFs, Warehouse, default_warehouse
from edgeforge.sources.sinks import read_tsv
from edgeforge.sources.snapshot import read_snapshot, snapshot_tables, table_name

RAW_TABLES = (
    "gene_info",
    "gene_accessions",
    "uniprot_entries",
    "source_lines",
    "disgenet_network",
    "disgenet_genes",
    "disgenet_diseases",
    "jensen_associations",
    "biogrid_interactions",
    "screen_pairs",
    "pathway_interactions",
    "string_links",
    "disease_terms",
)
SNAPSHOT_PREFIX = "disgenet_"

STAGE_0_TABLES = (
    "entrez_genes",
    "uniprot_proteins",
    "string_proteins",
    "disgenet_network",
    "disgenet_genes",
    "disgenet_diseases",
)
DISEASE_EDGE_JOBS = (
    "ctd_target_disease",
    "disgenet_target_disease",
    "jensenlab_target_disease",
    "psygene_target_disease",
    "ttd_target_disease",
)
GENE_EDGE_JOBS = (
    "biogrid_target_target",
    "human_interactome_target_target",
    "pathwaycommons_target_target",
    "string_target_target",
)
STAGE_1_TABLES = DISEASE_EDGE_JOBS + GENE_EDGE_JOBS

R = TypeVar("R")

REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


class EdgeBuild:
    """Builds and serves the stored tables for one folder of raw tables."""

    def __init__(self, spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                 reuse: bool = True, snapshot_file: str | None = None,
                 jobs_at_once: tuple[int, int] = (4, 8), raw_paths: dict[str, str] | None = None,
                 valid_lines_only: bool = False):
        """``raw_paths`` names tables that lie elsewhere than in ``source_dir``.

        With ``valid_lines_only`` lines of raw text files whose fields don't match
        their header are kept in a side table, and the jobs go on without them.
        """
        self.spark = spark
        self.jobs_at_once = jobs_at_once
        self.source_dir = source_dir.rstrip("/")
        self.raw_paths = raw_paths or {}
        self.snapshot_file = snapshot_file
        self.warehouse = warehouse or default_warehouse(spark, [
            *map(self.raw_path, RAW_TABLES), *([snapshot_file] if snapshot_file else [])])
        if valid_lines_only and warehouse is None:
            self.warehouse = self.warehouse.sub("valid-lines")
        self.valid_lines_only = valid_lines_only
        self.reuse = reuse
        self.formats: dict[str, str] = {}

    # -- raw inputs ---------------------------------------------------------------------
    def raw_path(self, name: str) -> str:
        return self.raw_paths.get(name, f"{self.source_dir}/{name}.parquet")

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.raw_path(name))

    def lines(self) -> DataFrame:
        lines = self.raw("source_lines")
        return valid_lines(lines, self.malformed_lines()) if self.valid_lines_only else lines

    def malformed_lines(self) -> DataFrame:
        """The lines of raw text files that have more or fewer fields than their header."""
        return self._stored("side", "malformed_lines", lambda: malformed_line_quarantine(self.raw("source_lines")))

    def snapshot_sources(self) -> dict[str, DataFrame]:
        """The raw snapshot tables: from a snapshot file's catalogue when one is
        given, else the ``disgenet_*`` tables found by listing the source folder."""
        if self.snapshot_file:
            return read_snapshot(self.spark, self.snapshot_file)
        return {t: self.raw(t) for t in self.snapshot_tables()}

    def snapshot_tables(self) -> list[str]:
        """Discover the snapshot's tables by listing the source folder."""
        if self.snapshot_file:
            return sorted(table_name(t) for t in snapshot_tables(self.snapshot_file))
        found = HadoopFs(self.spark).glob(f"{self.source_dir}/{SNAPSHOT_PREFIX}*.parquet")
        names = {p.rstrip("/").rsplit("/", 1)[-1][: -len(".parquet")] for p, _, _ in found}
        return sorted(names)

    # -- stored tables ------------------------------------------------------------------
    def _stored(self, zone: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.warehouse.materialize(zone, name, build, reuse=self.reuse)

    def lookup(self, name: str) -> DataFrame:
        if name.startswith(SNAPSHOT_PREFIX):
            self.export_snapshot()
            return self.warehouse.read("lookup", name)
        builders = {
            "entrez_genes": lambda: lk.entrez_genes(
                self.raw("gene_info"), lk.hgnc_lookup(self.lines()), self.raw("gene_accessions")
            ),
            "uniprot_proteins": lambda: lk.uniprot_proteins(self.raw("uniprot_entries")),
            "string_proteins": lambda: lk.string_proteins(self.lines()),
        }
        return self._stored("lookup", name, builders[name])

    def export_snapshot(self, corrected: bool = False, fmt: str = "parquet",
                        fallback_to_tsv: bool = False) -> dict[str, str]:
        """Export every snapshot table with the missing-value rule.

        Returns the format written per table. Parquet is the default; text
        is written when asked for (``fmt='tsv'``), or after a failed
        Parquet write when ``fallback_to_tsv`` is set. The formats are also
        stored, as the side table ``snapshot_formats``.
        """
        suffix = "_corrected" if corrected else ""
        zone = "lookup"

        def export(table: str, source: DataFrame) -> tuple[str, str]:
            name = table + suffix
            if self.reuse and self.warehouse.is_complete(zone, name):
                version = self.warehouse.complete_version(zone, name) or ""
                return name, "tsv" if version.endswith(".tsv") else "parquet"
            exported = lk.export_snapshot_table(source, corrected=corrected)
            if fmt == "tsv":
                self.warehouse.write(exported, zone, name, fmt="tsv")
                return name, "tsv"
            try:
                self.warehouse.write(exported, zone, name)
                return name, "parquet"
            except Exception:
                if not fallback_to_tsv:
                    raise
                self.warehouse.write(exported, zone, name, fmt="tsv")
                return name, "tsv"

        steps = [lambda t=t, src=src: export(t, src) for t, src in self.snapshot_sources().items()]
        written = dict(self.run_together(steps, self.jobs_at_once[0]))
        self.formats.update(written)
        report = f"snapshot_formats{suffix}"
        if not (self.reuse and self.warehouse.is_complete("side", report)):
            self.warehouse.write(self.spark.createDataFrame(sorted(written.items()), "table_name string, format string"), "side", report)
        return written

    def snapshot(self, table: str, corrected: bool = False) -> DataFrame:
        """An exported snapshot table, read back in whichever format it was written."""
        name = table + ("_corrected" if corrected else "")
        if not self.warehouse.is_complete("lookup", name):
            self.export_snapshot(corrected=corrected)
        version = self.warehouse.complete_version("lookup", name) or ""
        if version.endswith(".tsv"):
            return read_tsv(self.spark, version, self.snapshot_sources()[table].schema)
        return self.warehouse.read("lookup", name)

    # -- derived mappings ---------------------------------------------------------------
    def gene_map(self) -> DataFrame:
        return lk.ensembl_gene_map(self.lookup("entrez_genes"))

    def crosswalk(self) -> DataFrame:
        return lk.gene_string_crosswalk(self.lookup("entrez_genes"), self.lookup("string_proteins"))

    def aliases(self, corrected: bool = False) -> DataFrame:
        return lk.gene_alias_table(self.lookup("entrez_genes"), corrected=corrected)

    # -- edge tables --------------------------------------------------------------------
    def edge_builders(self) -> dict[str, Callable[[], DataFrame]]:
        lines = self.lines
        return {
            "ctd_target_disease": lambda: de.ctd_target_disease(lines()),
            "ctd_target_disease_corrected": lambda: de.ctd_target_disease(lines(), corrected=True),
            "disgenet_target_disease": lambda: de.disgenet_target_disease(
                self.snapshot("disgenet_network"), self.snapshot("disgenet_genes"),
                self.snapshot("disgenet_diseases"),
            ),
            "jensenlab_target_disease": lambda: de.jensenlab_target_disease(
                self.raw("jensen_associations"), self.aliases()
            ),
            "jensenlab_target_disease_corrected": lambda: de.jensenlab_target_disease(
                self.raw("jensen_associations"), self.aliases(corrected=True)
            ),
            "psygene_target_disease": lambda: de.psygene_target_disease(lines()),
            "ttd_target_disease": lambda: de.ttd_target_disease(lines()),
            "ttd_target_disease_corrected": lambda: de.ttd_target_disease(lines(), corrected=True),
            "biogrid_target_target": lambda: ge.biogrid_target_target(self.raw("biogrid_interactions")),
            "biogrid_target_target_corrected": lambda: ge.biogrid_target_target_corrected(
                self.raw("biogrid_interactions")
            ),
            "human_interactome_target_target": lambda: ge.human_interactome_target_target(
                self.raw("screen_pairs"), self.gene_map()
            ),
            "pathwaycommons_target_target": lambda: ge.pathwaycommons_target_target(
                self.raw("pathway_interactions"), self.lookup("entrez_genes")
            ),
            "string_target_target": lambda: ge.string_target_target(
                self.raw("string_links"), self.crosswalk()
            ),
        }

    def edge(self, name: str) -> DataFrame:
        return self._stored("edge", name, self.edge_builders()[name])

    def stored(self, zone: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Any other table this build writes (unified edges, side tables)."""
        return self._stored(zone, name, build)

    # -- stages -------------------------------------------------------------------------
    def _report(self, rows: list[tuple[str, int]]) -> DataFrame:
        return self.spark.createDataFrame(rows, REPORT_SCHEMA)

    def run_together(self, steps: Sequence[Callable[[], R]], width: int) -> list[R]:
        """Run independent steps as concurrent Spark jobs; results in ``steps`` order.

        Steps are submitted from a thread pool so that one job's last tasks
        do not leave the cluster idle; the threads carry the caller's job
        group, tags and scheduler pool. The first failure is raised once
        every submitted step has finished.
        """
        if width <= 1 or len(steps) <= 1:
            return [step() for step in steps]
        carry = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(max_workers=min(width, len(steps))) as pool:
            futures = [pool.submit(carry(step)) for step in steps]
            return [f.result() for f in futures]

    def _build_together(self, names: Sequence[str], build: Callable[[str], DataFrame],
                        width: int) -> list[tuple[str, int]]:
        """Build independent tables concurrently; ``(name, row count)`` in ``names`` order."""
        counts = self.run_together([lambda n=name: build(n).count() for name in names], width)
        return list(zip(names, counts))

    def stage_0(self) -> DataFrame:
        """Build every lookup table; one report row per table written."""
        self.export_snapshot()
        snapshots = [n for n in STAGE_0_TABLES if n.startswith(SNAPSHOT_PREFIX)]
        lookups = [n for n in STAGE_0_TABLES if not n.startswith(SNAPSHOT_PREFIX)]
        counts = dict(self._build_together(snapshots, self.snapshot, 1))
        counts.update(self._build_together(lookups, self.lookup, self.jobs_at_once[0]))
        return self._report([(name, counts[name]) for name in STAGE_0_TABLES])

    def stage_0_complete(self) -> bool:
        return all(self.warehouse.is_complete("lookup", n) for n in STAGE_0_TABLES)

    def stage_1(self) -> DataFrame:
        """Build the nine edge tables; runs only after the lookup stage is complete."""
        if not self.stage_0_complete():
            raise RuntimeError("the lookup stage has not completed; run stage 0 first")
        return self._report(self._build_together(STAGE_1_TABLES, self.edge, self.jobs_at_once[1]))

    def run_all(self) -> DataFrame:
        """Both stages; complete tables from an earlier, stopped run are kept."""
        first = self.stage_0().collect()
        second = self.stage_1().collect()
        return self._report([(r.table_name, r.row_count) for r in first + second])

    def run_step(self, stage: str, step: str) -> DataFrame:
        """One job chosen by stage and step name, as a command line would."""
        stages = {
            "0": {"entrez_genes": lambda: self.lookup("entrez_genes"),
                  "uniprot_proteins": lambda: self.lookup("uniprot_proteins"),
                  "string_proteins": lambda: self.lookup("string_proteins"),
                  "disgenet": lambda: self.snapshot("disgenet_network")},
            "1_td": {n: (lambda n=n: self.edge(n)) for n in DISEASE_EDGE_JOBS},
            "1_tt": {n: (lambda n=n: self.edge(n)) for n in GENE_EDGE_JOBS},
        }
        if stage not in stages:
            raise KeyError(f"unknown stage {stage!r}; choose from {sorted(stages)}")
        if step not in stages[stage]:
            raise KeyError(f"unknown step {step!r} in stage {stage}; choose from {sorted(stages[stage])}")
        return stages[stage][step]()

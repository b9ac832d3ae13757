"""Command line: build the tables, run one step, or turn raw files into a line table.

    python -m edgeforge build --source-dir DIR
    python -m edgeforge step --source-dir DIR --stage 1_tt --step string_target_target
    python -m edgeforge ingest --out DIR/source_lines.parquet --base RAW_ROOT FILE_OR_GLOB ...
    python -m edgeforge downloads --from-dir DOWNLOADS --out DIR
    spark-submit --conf spark.checkpoint.dir=SHARED_DIR edgeforge/__main__.py build --cluster --source-dir DIR

``build`` and ``step`` print the report or the first rows; stored tables go
to the warehouse under ``spark.checkpoint.dir``. ``ingest`` reads plain or
gzip text files and ``.tar.gz`` / ``.zip`` archives into the
``(file_name, member, line_no, line)`` table that the parsers read, and
``downloads`` turns the delimited dumps into the other input tables.
"""

from __future__ import annotations

import argparse

from edgeforge.plans.build import EdgeBuild
from edgeforge.session import cluster_session, local_session
from edgeforge.sources.downloads import ingest_downloads
from edgeforge.sources.lines import read_archive_lines, read_text_lines

ARCHIVE_SUFFIXES = (".tar.gz", ".tgz", ".tar", ".zip")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="edgeforge")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="run both stages")
    b.add_argument("--source-dir", required=True)
    s = sub.add_parser("step", help="run one job by stage and step name")
    s.add_argument("--source-dir", required=True)
    s.add_argument("--stage", required=True, choices=["0", "1_td", "1_tt"])
    s.add_argument("--step", required=True)
    i = sub.add_parser("ingest", help="read raw text files and archives into a line table")
    i.add_argument("--out", required=True)
    i.add_argument("--base", default=None, help="prefix removed from file names")
    i.add_argument("paths", nargs="+")
    d = sub.add_parser("downloads", help="read downloaded dumps into typed tables")
    d.add_argument("--from-dir", required=True, help="folder with one folder of files per table")
    d.add_argument("--out", required=True)
    for p in (b, s, i, d):
        p.add_argument("--master-cores", default="*", help="cores of a local run")
        p.add_argument("--cluster", action="store_true",
                       help="use the master of spark-submit and the cluster settings")
    args = parser.parse_args(argv)

    spark = cluster_session() if args.cluster else local_session(cores=args.master_cores)
    if args.command == "build":
        EdgeBuild(spark, args.source_dir).run_all().show(50, truncate=False)
    elif args.command == "step":
        EdgeBuild(spark, args.source_dir).run_step(args.stage, args.step).show(20, truncate=False)
    elif args.command == "downloads":
        ingest_downloads(spark, args.from_dir, args.out)
    else:
        archives = [p for p in args.paths if p.lower().endswith(ARCHIVE_SUFFIXES)]
        texts = [p for p in args.paths if p not in archives]
        parts = []
        if texts:
            parts.append(read_text_lines(spark, texts, base=args.base))
        if archives:
            parts.append(read_archive_lines(spark, archives, base=args.base))
        lines = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        lines.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()

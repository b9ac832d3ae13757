"""Readers and writers: exact round trips through files the test writes."""

import gzip
import io
import os
import tarfile
import tempfile
import zipfile
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeforge.sources.lines import headed_records, field, ragged_rows, read_archive_lines, read_text_lines
from edgeforge.sources.parquet import scan_parquet
from edgeforge.sources.sinks import read_tsv, write_tsv


def _scratch():
    return tempfile.mkdtemp(prefix="edgeforge-test-")


def test_text_lines_numbered_per_file(spark):
    d = _scratch()
    a = ["h1\th2", "x\ty", "", "z\tw"]
    b = [f"line {i}" for i in range(1, 2001)]
    with open(os.path.join(d, "a.txt"), "w") as fh:
        fh.write("\n".join(a) + "\n")
    with gzip.open(os.path.join(d, "b.txt.gz"), "wt") as fh:
        fh.write("\n".join(b) + "\n")
    lines = read_text_lines(spark, [os.path.join(d, "a.txt"), os.path.join(d, "b.txt.gz")], base=d)
    got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    want = {("a.txt", i + 1): v for i, v in enumerate(a)}
    want.update({("b.txt.gz", i + 1): v for i, v in enumerate(b)})
    assert got == want


def test_text_lines_across_many_splits(spark):
    d = _scratch()
    rows = [f"{i}\t{'x' * 50}" for i in range(1, 20001)]
    path = os.path.join(d, "big.tsv")
    with open(path, "w") as fh:
        fh.write("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_text_lines(spark, path, base=d)
        assert lines.rdd.getNumPartitions() >= 1
        got = lines.select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(rows)
    assert all(int(r.line.split("\t")[0]) == r.line_no for r in got)


def test_archive_members(spark):
    d = _scratch()
    member = "GeneId\tScore\n1\t0.5\n2\t0.7\n"
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tf:
        for name, text in [("psy_v02.txt", member), ("README.txt", "about\n")]:
            data = text.encode()
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tf.addfile(info, io.BytesIO(data))
    with open(os.path.join(d, "x.tar.gz"), "wb") as fh:
        fh.write(buf.getvalue())
    with zipfile.ZipFile(os.path.join(d, "y.zip"), "w") as zf:
        zf.writestr("psy_v02.txt", member)
    lines = read_archive_lines(spark, [os.path.join(d, "x.tar.gz"), os.path.join(d, "y.zip")], base=d)
    got = sorted((r.file_name, r.member, r.line_no, r.line) for r in lines.collect())
    assert ("x.tar.gz", "README.txt", 1, "about") in got
    assert ("y.zip", "psy_v02.txt", 3, "2\t0.7") in got
    assert len(got) == 1 + 3 + 3
    recs = headed_records(lines.where(F.col("member") == "psy_v02.txt"))
    assert sorted(r.s for r in recs.select(field("Score").alias("s")).collect()) == ["0.5", "0.5", "0.7", "0.7"]


def test_headed_records_per_file_header_order(spark):
    rows = [
        ("f1", None, 1, "a\tb"), ("f1", None, 2, "1\t2"), ("f1", None, 3, ""),
        ("f2", None, 1, "b\ta"), ("f2", None, 2, "3\t4"), ("f2", None, 3, "5"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, member string, line_no long, line string")
    got = Counter(tuple(r) for r in headed_records(lines).select(field("a"), field("b")).collect())
    assert got == Counter({("1", "2"): 1, ("4", "3"): 1, (None, "5"): 1})


def test_ragged_rows_pad_and_cut(spark):
    rows = [("t", None, i, v) for i, v in enumerate(["pre", "a\tb", "", "a\tb\tc\td\te"], start=1)]
    lines = spark.createDataFrame(rows, "file_name string, member string, line_no long, line string")
    got = Counter(tuple(r)[3:] for r in ragged_rows(lines, skip=1, width=4).collect())
    assert got == Counter({("a", "b", "c", "d"): 1, ("a", "b", None, None): 1})


def test_tsv_round_trip_keeps_null_empty_tabs_quotes_newlines(spark):
    # Made-up cell values chosen to break naive delimited text.
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                           T.StructField("x", T.DoubleType())])
    rows = [(1, None, 1.5), (2, "", None), (3, 'say "hi"\tthere', 2.0), (4, "two\nlines", 3.0),
            (5, "  padded  ", 4.0), (6, "NA", 5.0)]
    df = spark.createDataFrame(rows, schema)
    out = os.path.join(_scratch(), "t.tsv")
    write_tsv(df, out)
    back = read_tsv(spark, out, schema)
    assert sorted(back.collect(), key=lambda r: r.k) == sorted(df.collect(), key=lambda r: r.k)
    for name in os.listdir(out):
        if name.endswith(".csv"):
            with open(os.path.join(out, name)) as fh:
                assert fh.readline().rstrip("\n").replace('"', "").split("\t") == ["k", "v", "x"]


def test_scan_parquet_or_of_ands_equals_filter_then_select(spark):
    rows = [(1, 0.9, "CURATED", "X"), (2, 0.1, "CURATED", "CausalMutation"), (3, None, "CURATED", None),
            (4, 0.7, None, "Y"), (5, 0.6, "CURATED", "Z"), (6, 0.2, "OTHER", "Z")]
    df = spark.createDataFrame(rows, "id long, score double, source string, kind string")
    path = os.path.join(_scratch(), "p.parquet")
    df.write.parquet(path)
    filters = [[("score", ">=", 0.5), ("source", "=", "CURATED")], [("kind", "=", "CausalMutation")]]
    got = sorted(r.id for r in scan_parquet(spark, path, ["id", "source"], filters).collect())
    assert got == [1, 2, 5]
    plan = scan_parquet(spark, path, ["id"], filters)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan


def test_snapshot_file_tables_discovered_and_read_in_slices(spark):
    import sqlite3

    from edgeforge.sources.snapshot import read_snapshot, snapshot_tables

    path = os.path.join(_scratch(), "snap.db")
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE geneAttributes (geneNID INTEGER, geneId INTEGER, pLI TEXT)")
    con.execute("CREATE TABLE diseaseAttributes (diseaseNID INTEGER, diseaseId TEXT, score REAL)")
    # Made-up rows; one cell holds text in an integer column, as snapshots can.
    con.executemany("INSERT INTO geneAttributes VALUES (?, ?, ?)",
                    [(i, 1000 + i, "NA" if i % 3 == 0 else str(i / 10)) for i in range(1, 101)] + [(101, "x", None)])
    con.executemany("INSERT INTO diseaseAttributes VALUES (?, ?, ?)", [(1, "C0000001", 0.5), (2, "C0000002", None)])
    con.commit()
    con.close()
    assert snapshot_tables(path) == ["diseaseAttributes", "geneAttributes"]
    tables = read_snapshot(spark, path, slices=4)
    genes = tables["disgenet_genes"]
    assert genes.dtypes == [("gene_nid", "bigint"), ("gene_id", "string"), ("pli", "string")]
    got = {r.gene_nid: (r.gene_id, r.pli) for r in genes.collect()}
    assert len(got) == 101 and got[101] == ("x", None) and got[3] == ("1003", "NA") and got[5] == ("1005", "0.5")
    assert sorted(tuple(r) for r in tables["disgenet_diseases"].collect()) == [(1, "C0000001", 0.5), (2, "C0000002", None)]


def test_read_delimited_with_header_and_quotes(spark):
    from pyspark.sql import types as T

    from edgeforge.sources.lines import read_delimited

    d = _scratch()
    with gzip.open(os.path.join(d, "x.tsv.gz"), "wt") as fh:
        fh.write('a\tb\tc\n1\t"say ""hi"""\t\n2\tplain\tz\n')
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.StringType())])
    got = sorted(tuple(r) for r in read_delimited(spark, os.path.join(d, "x.tsv.gz"), schema).collect())
    assert got == [(1, 'say "hi"', ""), (2, "plain", "z")]


def test_ingest_round_trip_of_the_line_table(spark, small_dir):
    """Write the line table out as real files and archives, ingest them, compare."""
    from collections import defaultdict

    lines = spark.read.parquet(os.path.join(small_dir, "source_lines.parquet")).collect()
    files = defaultdict(list)
    for r in lines:
        files[(r.file_name, r.member)].append((r.line_no, r.line))
    base = _scratch()
    plain, archives = [], defaultdict(dict)
    for (name, member), rows in files.items():
        text = "".join(v + "\n" for _, v in sorted(rows))
        if member is None:
            path = os.path.join(base, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            opener = gzip.open if name.endswith((".gz",)) else open
            with opener(path, "wt") as fh:
                fh.write(text)
            plain.append(path)
        else:
            archives[name][member] = text
    for name, members in archives.items():
        path = os.path.join(base, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with tarfile.open(path, "w:gz") as tf:
            for member, text in members.items():
                data = text.encode()
                info = tarfile.TarInfo(member)
                info.size = len(data)
                tf.addfile(info, io.BytesIO(data))
    got = read_text_lines(spark, plain, base=base).unionByName(
        read_archive_lines(spark, [os.path.join(base, n) for n in archives], base=base))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in lines)

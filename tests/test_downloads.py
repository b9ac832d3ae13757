"""Downloaded dumps become typed tables, whatever the order of their columns."""

import gzip
import sqlite3

import pytest
from pyspark.sql import types as T
from pyspark.sql.datasource import EqualTo, StringStartsWith

from edgeforge.plans.build import EdgeBuild
from edgeforge.sources.downloads import HEADED, read_download, read_releases
from edgeforge.sources.lines import read_delimited
from edgeforge.sources.snapshot import SnapshotTableSource, read_snapshot, read_snapshot_table


def test_columns_are_found_by_name(spark, tmp_path):
    # Made-up protein entries: columns out of order, one too many, cells with a tab, a quote, a line break and spaces.
    folder = tmp_path / "uniprot_entries"
    folder.mkdir()
    text = ('Length\tEntry\tExtra\tProtein names\tEntry Name\tReviewed\tPathway\tGene Names (primary)\n'
            '12\tU1\tx\t"a\tb ""c""\nd"\tN1\treviewed\t\t GA \n'
            '\tU2\t\tp\tN2\tunreviewed\tq\tGB\n')
    (folder / "entries.tsv.gz").write_bytes(gzip.compress(text.encode()))
    rows = {r.entry: r for r in read_download(spark, str(tmp_path), "uniprot_entries").collect()}
    assert set(rows) == {"U1", "U2"}
    assert (rows["U1"].length, rows["U1"].protein_names, rows["U1"].gene_names_primary, rows["U1"].pathway) == (12, 'a\tb "c"\nd', " GA ", "")
    assert rows["U2"].length is None


def test_accessions_are_numbered_over_all_files_in_order(spark, tmp_path):
    # Made-up accessions; the last file is the largest and names hold odd characters.
    folder = tmp_path / "gene_accessions"
    folder.mkdir()
    names, at = [name for _, name, _ in HEADED["gene_accessions"]], 0
    for file, size in (("a [1] %20.tsv", 2), ("b é.tsv", 1), ("c.tsv", 300)):
        (folder / file).write_text("\t".join(names) + "\n" + "".join(f"9606\t{i}" + "\t-" * 4 + "\t1\n" for i in range(at, at + size)))
        at += size
    got = read_download(spark, str(tmp_path), "gene_accessions").orderBy("line_no").collect()
    assert [r.gene_id for r in got] == list(range(at)) and len({r.line_no for r in got}) == at


def test_files_of_one_folder_differ_in_their_columns(spark, tmp_path):
    # Made up: the same columns in another order, one too many, one too few, an empty file and odd file names.
    schema = T.StructType([T.StructField("x", T.LongType()), T.StructField("y.z", T.StringType()), T.StructField("w", T.StringType())])
    for name, text in {"a.tsv": "x\ty.z\tw\n1\tone\t\n", "b [1] %20.tsv": "w\ty.z\textra\tx\nv\ttwo\t?\t2\n", "c.tsv": "y.z\tx\nthree\t3\n", "d.tsv": ""}.items():
        (tmp_path / name).write_text(text)
    for line_breaks in (False, True):
        got = {tuple(r) for r in read_delimited(spark, str(tmp_path), schema, line_breaks=line_breaks).collect()}
        assert got == {(1, "one", ""), (2, "two", "v"), (3, "three", None)}
    with pytest.raises(ValueError, match="absent"):
        read_delimited(spark, str(tmp_path), T.StructType([T.StructField("absent", T.StringType())]))


def test_overlapping_releases_give_each_record_once(spark, tmp_path):
    # Made-up records: the second release repeats one, lacks most columns and has its columns turned round.
    columns = [name for _, name, _ in HEADED["biogrid_interactions"]]
    record = lambda key: "\t".join([str(key), *(str(i) for i in range(1, len(columns)))])
    (tmp_path / "1.tsv").write_text("\t".join(columns) + f"\n{record(7)}\n{record(8)}\n")
    (tmp_path / "2.tsv").write_text("\t".join(reversed(columns)) + "\n" + "\n".join("\t".join(reversed(record(k).split("\t"))) for k in (8, 9)) + "\n")
    (tmp_path / "3.tsv").write_text(f"{columns[1]}\t{columns[0]}\n5\t10\n")
    got = {r.interaction_id: r for r in read_releases(spark, str(tmp_path), "biogrid_interactions", "interaction_id").collect()}
    assert sorted(got) == [7, 8, 9, 10] and got[10].entrez_gene_a == 5 and got[10].score is None
    assert tuple(got[7])[1:] == tuple(got[8])[1:] == tuple(got[9])[1:]


def test_screens_are_named_by_their_folder(spark, tmp_path):
    for screen in ("A-1", "B"):
        folder = tmp_path / "screen_pairs" / f"screen={screen}"
        folder.mkdir(parents=True)
        (folder / "pairs.tsv").write_text(f"ENSG1\tENSG{screen}\n")
    got = {tuple(r) for r in read_download(spark, str(tmp_path), "screen_pairs").select("screen", "ensembl_id_1", "ensembl_id_2").collect()}
    assert got == {("A-1", "ENSG1", "ENSGA-1"), ("B", "ENSG1", "ENSGB")}


def test_snapshot_file_with_published_names(spark, small_dir, tmp_path):
    path = str(tmp_path / "snapshot.db")
    with sqlite3.connect(path) as con:  # made-up rows; one reference is text in a number column
        con.executescript("""
            CREATE TABLE geneDiseaseNetwork (NID INTEGER, diseaseNID INTEGER, geneNID INTEGER, source TEXT, associationType TEXT,
                                             sentence TEXT, pmid INTEGER, score REAL, year INTEGER);
            INSERT INTO geneDiseaseNetwork VALUES (1, 7, 5, 'S', 'Marker', 'has NA inside', 99, 0.5, 2001), (2, 8, 5, 'S', 'NA', 'x', 'odd', 1, NULL);
            CREATE TABLE geneAttributes (geneNID INTEGER, geneId INTEGER);
            INSERT INTO geneAttributes VALUES (5, 500);
            CREATE TABLE diseaseAttributes (diseaseNID INTEGER, diseaseId TEXT);
            INSERT INTO diseaseAttributes VALUES (7, 'C0000007');
        """)
    assert {r.pmid for r in read_snapshot(spark, path)["disgenet_network"].collect()} == {"99", "odd"}
    build = EdgeBuild(spark, small_dir, snapshot_file=path)
    got = {tuple(r) for r in build.edge("disgenet_target_disease").collect()}
    assert got == {(500, "C0000007", 0.5, "S", "Marker", 99, None), (500, None, 1.0, "S", None, None, "x")}
    assert {r.pmid for r in build.snapshot("disgenet_network").collect()} == {"99", "odd"}


def test_filters_reach_the_snapshot_file(spark, tmp_path):
    path = str(tmp_path / "snapshot.db")
    rows = [(i, None if i % 7 == 0 else i / 4, f"n{i % 5}", "text" if i == 3 else i, b"\x01" if i == 4 else "x") for i in range(1, 101)]
    with sqlite3.connect(path) as con:
        con.execute('CREATE TABLE t (id INTEGER, score REAL, "na me" TEXT COLLATE NOCASE, odd INTEGER, raw TEXT)')
        con.executemany("INSERT INTO t VALUES (?, ?, ?, ?, ?)", rows)
    table = read_snapshot_table(spark, path, "t", slices=3)
    assert [kind for _, kind in table.dtypes] == ["bigint", "double", "string", "string", "string"]
    kept = table.collect()
    assert sorted((r.id, r.score, r["na me"], r.odd, r.raw) for r in kept) == [
        (i, s, n, str(o), "01" if i == 4 else r) for i, s, n, o, r in rows]
    conditions = ["id = 5", "id > 90 AND id <= 95", "score < 2.5", "score IS NULL", "`na me` = 'N1'", "`na me` IN ('n1', 'n2')",
                  "`na me` LIKE 'n%'", "id IN (1, 2, 300)", "odd = '7'", "odd >= '98'", "raw = '01'", "NOT id = 5", "score >= 24 AND `na me` IS NOT NULL"]
    for condition in conditions:
        want = spark.createDataFrame(kept, table.schema).where(condition)
        assert sorted(table.where(condition).collect()) == sorted(want.collect()), condition
    reader = SnapshotTableSource({"path": path, "table": "t", "mixed": "odd"}).reader(table.schema)
    filters = [EqualTo(("id",), 5), StringStartsWith(("na me",), "n"), EqualTo(("odd",), "5")]
    assert list(reader.pushFilters(filters)) == filters[2:]
    assert sum(batch.num_rows for part in reader.partitions() for batch in reader.read(part)) == 1


def test_text_in_a_key_column_of_the_snapshot(spark, small_dir, tmp_path):
    path = str(tmp_path / "snapshot.db")
    with sqlite3.connect(path) as con:  # made-up rows; one gene key is text
        con.executescript("""
            CREATE TABLE geneDiseaseNetwork (NID INTEGER, diseaseNID INTEGER, geneNID INTEGER, source TEXT, associationType TEXT,
                                             sentence TEXT, pmid INTEGER, score REAL, year INTEGER);
            INSERT INTO geneDiseaseNetwork VALUES (1, 7, 5, 'S', 'M', 's', 1, 0.5, 2001), (2, 7, 'five', 'S', 'M', 's', 2, 0.5, 2001);
            CREATE TABLE geneAttributes (geneNID INTEGER, geneId INTEGER);
            INSERT INTO geneAttributes VALUES (5, 500);
            CREATE TABLE diseaseAttributes (diseaseNID INTEGER, diseaseId TEXT);
            INSERT INTO diseaseAttributes VALUES (7, 'C0000007');
        """)
    got = EdgeBuild(spark, small_dir, snapshot_file=path).edge("disgenet_target_disease").collect()
    assert sorted((r.pubmed_evidence, r.gene_id, r.disease_id) for r in got) == [(1, 500, "C0000007"), (2, None, "C0000007")]

"""Downloaded dumps as the typed tables that the jobs read.

A download folder holds one folder per table with that table's files, plain
or compressed. Columns are found by the names in each file's header. Files
without a header lie in folders that name what their rows belong to:
``screen_pairs/screen=<name>/`` and ``jensen_associations/channel=<name>/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeforge.operators.identifiers import union_all
from edgeforge.sources.lines import read_delimited
from edgeforge.sources.sinks import write_parquet

# Per table: its column, the file's column and the type.
HEADED = {
    "gene_info": [
        ("tax_id", "#tax_id", "long"), ("gene_id", "GeneID", "long"), ("symbol", "Symbol", "string"),
        ("locus_tag", "LocusTag", "string"), ("synonyms", "Synonyms", "string"), ("dbxrefs", "dbXrefs", "string"),
        ("chromosome", "chromosome", "string"), ("map_location", "map_location", "string"),
        ("description", "description", "string"), ("type_of_gene", "type_of_gene", "string"),
        ("full_name", "Full_name_from_nomenclature_authority", "string"),
        ("other_designations", "Other_designations", "string"), ("modification_date", "Modification_date", "string"),
    ],
    "gene_accessions": [
        ("tax_id", "#tax_id", "long"), ("gene_id", "GeneID", "long"), ("status", "status", "string"),
        ("rna_accession", "RNA_nucleotide_accession.version", "string"),
        ("protein_accession", "protein_accession.version", "string"),
        ("genomic_accession", "genomic_nucleotide_accession.version", "string"),
        ("start_position", "start_position_on_the_genomic_accession", "long"),
    ],
    "uniprot_entries": [
        ("entry", "Entry", "string"), ("entry_name", "Entry Name", "string"), ("protein_names", "Protein names", "string"),
        ("reviewed", "Reviewed", "string"), ("length", "Length", "long"),
        ("gene_names_primary", "Gene Names (primary)", "string"), ("pathway", "Pathway", "string"),
    ],
    "biogrid_interactions": [
        ("interaction_id", "#BioGRID Interaction ID", "long"),
        ("entrez_gene_a", "Entrez Gene Interactor A", "long"), ("entrez_gene_b", "Entrez Gene Interactor B", "long"),
        ("official_symbol_a", "Official Symbol Interactor A", "string"),
        ("official_symbol_b", "Official Symbol Interactor B", "string"),
        ("experimental_system", "Experimental System", "string"),
        ("experimental_system_type", "Experimental System Type", "string"), ("pubmed_id", "Pubmed ID", "string"),
        ("organism_a", "Organism Interactor A", "long"), ("organism_b", "Organism Interactor B", "long"),
        ("throughput", "Throughput", "string"), ("score", "Score", "string"), ("qualifications", "Qualifications", "string"),
        ("tags", "Tags", "string"), ("source_database", "Source Database", "string"),
    ],
    "pathway_interactions": [
        ("participant_a", "PARTICIPANT_A", "string"), ("interaction_type", "INTERACTION_TYPE", "string"),
        ("participant_b", "PARTICIPANT_B", "string"), ("interaction_data_source", "INTERACTION_DATA_SOURCE", "string"),
        ("interaction_pubmed_id", "INTERACTION_PUBMED_ID", "string"), ("pathway_names", "PATHWAY_NAMES", "string"),
    ],
    "string_links": [
        ("protein1", "protein1", "string"), ("protein2", "protein2", "string"),
        *[(c, c, "long") for c in ("neighborhood", "fusion", "cooccurence", "coexpression", "experimental", "database",
                                   "textmining", "combined_score")],
    ],
}
SCREEN_COLUMNS = [("ensembl_id_1", "string"), ("ensembl_id_2", "string"), ("screen", "string")]
_EVIDENCE = [("other_id", "string"), ("gene_symbol", "string"), ("disease_id", "string"), ("disease_name", "string")]
CHANNEL_COLUMNS = {
    "knowledge": [*_EVIDENCE, ("source", "string"), ("evidence_type", "string"), ("confidence", "double")],
    "textmining": [*_EVIDENCE, ("z_score", "double"), ("confidence", "double"), ("source", "string")],
    "experiments": [*_EVIDENCE, ("source", "string"), ("mean_rank_score", "string"), ("confidence", "double")],
}
ARRIVING = ("biogrid_interactions", "pathway_interactions", "jensen_associations")
DOWNLOADED_TABLES = (*HEADED, "screen_pairs", "jensen_associations")


def _schema(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, T.LongType() if kind == "long" else T.DoubleType() if kind == "double" else T.StringType())
                         for name, kind in columns])


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with increasing line numbers, by file name and then by place in the file.

    Each file has to be read by one task. Spark's own ids hold the task above the
    lowest 33 bits and the row below; the file's rank takes the task's place.
    """
    files = rows.sparkSession.createDataFrame(list(enumerate(sorted(rows.inputFiles()))), "rank long, file string")
    placed = rows.withColumns({"file": F.input_file_name(), "row": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    return placed.join(F.broadcast(files), "file").withColumn("line_no", F.shiftleft("rank", 33) + F.col("row")).drop("file", "rank", "row")


def read_download(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table from its files below ``folder``.

    Cells may hold line breaks, so a file is read by one task; the protein
    links, the largest files, hold none and are split where their compression
    allows it. Rows of accession files are numbered in the order of the files'
    names and then of their lines, so a long list may come in many files.
    """
    path = f"{folder.rstrip('/')}/{table}"
    if table == "screen_pairs":
        out = read_delimited(spark, path, _schema(SCREEN_COLUMNS), header=False)
    elif table == "jensen_associations":
        parts = [read_delimited(spark, f"{path}/channel={channel}", _schema(columns), header=False, line_breaks=True)
                 .withColumn("channel", F.lit(channel)) for channel, columns in CHANNEL_COLUMNS.items()]
        every = {name: kind for columns in CHANNEL_COLUMNS.values() for name, kind in columns}
        out = union_all([p.withColumns({c: F.lit(None).cast(kind) for c, kind in every.items() if c not in p.columns})
                         for p in parts])
    else:
        columns = HEADED[table]
        links = table == "string_links"
        cells = read_delimited(spark, path, _schema([(name, kind) for _, name, kind in columns]),
                               sep=" " if links else "\t", line_breaks=not links)
        out = cells.select(*[F.col(f"`{name}`").alias(column) for column, name, _ in columns])
    if table == "gene_accessions":
        out = _numbered(out)
    return out.withColumn("ingested_at", F.current_timestamp()) if table in ARRIVING else out


def read_releases(spark: SparkSession, folder: str, table: str, key: str) -> DataFrame:
    """One table from the files of several releases below ``folder``, each record once.

    Releases overlap, and may order their columns differently, add some or lack
    some. Of records with an equal ``key`` one stays: copies are alike, and of
    differing ones it is that with the greatest values, whatever the order of
    files. Records without a key all stay.
    """
    columns = HEADED[table]
    cells = read_delimited(spark, folder, _schema([(name, kind) for _, name, kind in columns]), line_breaks=True)
    records = cells.select(*[F.col(f"`{name}`").alias(column) for column, name, _ in columns])
    latest = records.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*[c for c in records.columns if c != key])).alias("record"))
    return latest.select(key, "record.*").unionByName(records.where(F.col(key).isNull()))


def ingest_downloads(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Write every downloaded table below ``out`` as Parquet; return the path of each."""
    paths = {table: f"{out.rstrip('/')}/{table}.parquet" for table in DOWNLOADED_TABLES}
    for table, path in paths.items():
        write_parquet(read_download(spark, folder, table), path)
    return paths

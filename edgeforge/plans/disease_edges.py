"""Stage 1 gene-disease edges from five resources.

Disease ids are not harmonised here: each resource keeps its own
spelling (``MESH:…``, ``C…``, ``DOID_…``, ``UMLS_…``, ``ICD11_…``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeforge.functions.text import (
    as_double,
    as_long,
    parse_coded_label,
    replace_literal,
    split_literal,
)
from edgeforge.operators.identifiers import enrich, exists_in, resolve_names, union_all
from edgeforge.sources.lines import field, field_at, files_with_prefix, headed_records, ragged_rows

CTD_PREFIX = "ctd/genes_diseases_"
CTD_HEADER_LINE = 28
CTD_DATA_START = 30
CTD_FIELDS = [
    "GeneSymbol",
    "GeneID",
    "DiseaseName",
    "DiseaseID",
    "DirectEvidence",
    "InferenceChemicalName",
    "InferenceScore",
    "OmimIDs",
    "PubMedIDs",
]
TTD_PREAMBLE_LINES = 22
TTD_DISEASE_PREFIX = "ttd/target_disease_"
TTD_PROTEIN_PREFIX = "ttd/target_uniprot_"
PSYGENET_PREFIX = "psygenet/"
PSYGENET_MEMBER = "psygenet_v02.txt"
TTD_COLUMNS = ["protein_id", "gene_name", "disease_id", "disease_name", "phase_evidence"]


# --- curated chemical-gene-disease files -------------------------------------------------

def ctd_records(lines: DataFrame) -> DataFrame:
    """Records past the 27-line preamble, header line 28 and the ``#`` line after it."""
    return headed_records(
        files_with_prefix(lines, CTD_PREFIX),
        header_line=CTD_HEADER_LINE,
        data_start=CTD_DATA_START,
        strip_header_prefix="# ",
    )


def ctd_raw_rows(lines: DataFrame) -> DataFrame:
    """Every record as named text columns, values exactly as written."""
    return ctd_records(lines).select(*[field(n).alias(n) for n in CTD_FIELDS])


def ctd_target_disease(lines: DataFrame, corrected: bool = False) -> DataFrame:
    """Gene-disease rows with direct evidence.

    The default keeps the disease id's colon (``MESH:D…``), as the
    legacy tables have it; ``corrected`` rewrites it to ``MESH_D…``.
    """
    recs = ctd_records(lines).where(field("DirectEvidence") != "")
    disease = field("DiseaseID")
    if corrected:
        disease = replace_literal(disease, ":", "_")
    return recs.select(
        as_long(field("GeneID")).alias("gene_id"),
        disease.alias("disease_id"),
        field("DirectEvidence").alias("evidence"),
        field("PubMedIDs").alias("pubmed_evidence"),
    )


def chemical_gene_disease_links(lines: DataFrame) -> DataFrame:
    """Gene-disease associations inferred through chemicals, with the chemicals behind each.

    ``best_score`` is the highest inference score; ``has_direct_evidence`` says
    whether the curated edges hold the pair too.
    """
    chemical = F.when(field("InferenceChemicalName") != "", field("InferenceChemicalName"))
    pairs = ctd_records(lines).select(
        as_long(field("GeneID")).alias("gene_id"), field("DiseaseID").alias("disease_id"), chemical.alias("chemical"),
        as_double(field("InferenceScore")).alias("score"), (field("DirectEvidence") != "").alias("direct"),
    ).groupBy("gene_id", "disease_id").agg(
        F.array_sort(F.collect_set("chemical")).alias("chemicals"),
        F.max(F.when(F.col("chemical").isNotNull() & ~F.isnan("score"), F.col("score"))).alias("best_score"),
        F.coalesce(F.max("direct"), F.lit(False)).alias("has_direct_evidence"))
    return pairs.where(F.size("chemicals") > 0).select(
        "gene_id", "disease_id", "chemicals", F.size("chemicals").cast("long").alias("n_chemicals"), "best_score",
        "has_direct_evidence")


def disease_names(lines: DataFrame, snapshot_diseases: DataFrame, associations: DataFrame,
                  drug_targets: DataFrame) -> DataFrame:
    """``(resource, disease_id, disease_name)``: what each source calls its diseases."""
    archives = headed_records(files_with_prefix(lines, PSYGENET_PREFIX).where(F.col("member") == PSYGENET_MEMBER))
    called = {
        "ctd": ctd_records(lines).select(field("DiseaseID").alias("disease_id"), field("DiseaseName").alias("disease_name")),
        "disgenet": snapshot_diseases,
        "jensenlab": associations,
        "psygenet": archives.select(field("Disease_Id").alias("disease_id"), field("Disease_Name").alias("disease_name")),
        "ttd": drug_targets,
    }
    return union_all([t.select(F.lit(r).alias("resource"), "disease_id", "disease_name") for r, t in called.items()]).distinct()


# --- database snapshot ------------------------------------------------------------------

def _alike(left: DataFrame, right: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``key`` of one type, text if the types differ."""
    if left.schema[key].dataType == right.schema[key].dataType:
        return left, right
    return tuple(df.withColumn(key, F.col(key).cast("string")) for df in (left, right))


def disgenet_target_disease(network: DataFrame, genes: DataFrame, diseases: DataFrame) -> DataFrame:
    """Associations with both surrogate keys swapped for public ids (null if unknown).

    A snapshot file may hold text in a key column; the keys are then compared as text.
    """
    edges = enrich(*_alike(network, genes, "gene_nid"), "gene_nid", "gene_nid", {"gene_id": "gene_id"})
    edges = enrich(*_alike(edges, diseases, "disease_nid"), "disease_nid", "disease_nid", {"disease_id": "disease_id"})
    return edges.select(
        as_long(F.col("gene_id")).alias("gene_id"),
        "disease_id",
        as_double(F.col("score")).alias("score"),
        "source",
        "association_type",
        as_long(F.col("pmid")).alias("pubmed_evidence"),
        F.col("sentence").alias("sentence_evidence"),
    )


# --- three-channel text-mining / knowledge / experiment evidence --------------------------

def jensen_evidence(associations: DataFrame) -> DataFrame:
    """The three channels in one shape, before names are resolved.

    Knowledge keeps its confidence and its own evidence type; text mining
    and experiments round confidence half to even and get a constant type.
    ``:`` in disease ids becomes ``_``.
    """
    channel = F.col("channel")
    rounded = F.bround(F.col("confidence"), 0).cast("long")
    confidence = F.when(channel == "knowledge", F.col("confidence").cast("long")).otherwise(rounded)
    kind = (
        F.when(channel == "knowledge", F.col("evidence_type"))
        .when(channel == "textmining", F.lit("textmining"))
        .when(channel == "experiments", F.lit("experiment"))
    )
    return associations.where(channel.isin("knowledge", "textmining", "experiments")).select(
        "gene_symbol",
        "source",
        confidence.alias("confidence"),
        kind.alias("type"),
        replace_literal(F.col("disease_id"), ":", "_").alias("disease_id"),
    )


def jensenlab_target_disease(associations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Evidence rows resolved to gene ids through the alias table (left join)."""
    ev = jensen_evidence(associations)
    out = resolve_names(ev, aliases, name_col="gene_symbol")
    return out.select("gene_symbol", "source", "confidence", "type", "disease_id", "gene_id")


# --- psychiatric associations inside archives --------------------------------------------

def psygene_target_disease(lines: DataFrame) -> DataFrame:
    """Rows of the delimited member of each archive; other members are ignored.

    The gene id is the first field by position: in some releases its
    header cell carries text of the archive's own header.
    """
    members = files_with_prefix(lines, PSYGENET_PREFIX).where(F.col("member") == PSYGENET_MEMBER)
    recs = headed_records(members)
    return recs.select(
        as_long(field_at(1)).alias("gene_id"),
        field("PsychiatricDisorder").alias("psychiatric_disorder"),
        as_long(field("Number_of_Abstracts")).alias("evidence"),
        as_long(field("Number_of_AbstractsValidated")).alias("validated_evidence"),
        as_double(field("Score")).alias("score"),
        replace_literal(field("Disease_Id"), "umls:", "UMLS_").alias("disease_id"),
    )


# --- drug targets from tagged records ----------------------------------------------------

def ttd_rows(lines: DataFrame, prefix: str) -> DataFrame:
    """Ragged tagged rows ``(id, tag, value, value2)`` past the 22-line preamble."""
    rows = ragged_rows(files_with_prefix(lines, prefix), skip=TTD_PREAMBLE_LINES, width=4)
    return rows.select(
        "file_name",
        F.col("c_0").alias("id"),
        F.col("c_1").alias("tag"),
        F.col("c_2").alias("value"),
        F.col("c_3").alias("value2"),
    )


def ttd_raw_rows(lines: DataFrame) -> DataFrame:
    """Positional columns of every tagged file, short rows padded with null."""
    return ragged_rows(files_with_prefix(lines, "ttd/"), skip=TTD_PREAMBLE_LINES, width=4).select(
        "file_name", "c_0", "c_1", "c_2", "c_3"
    )


def _tag(rows: DataFrame, tag: str) -> DataFrame:
    return rows.where(F.col("tag") == tag)


def ttd_target_proteins(lines: DataFrame) -> DataFrame:
    """One row per protein accession of each target, untrimmed."""
    prot = _tag(ttd_rows(lines, TTD_PROTEIN_PREFIX), "UNIPROID")
    return prot.select(
        F.col("id").alias("target_id"),
        F.explode(split_literal(F.col("value"), ";")).alias("protein_id"),
    )


def ttd_targets(lines: DataFrame) -> DataFrame:
    """Each known target with all that its tagged rows say: ``(id, times, names, indications)``.

    One pass gathers a target's rows. Only ids with a ``TARGETID`` row count;
    ``times`` is the number of these. A target without a name has one null name.
    """
    rows = ttd_rows(lines, TTD_DISEASE_PREFIX).where(F.col("id").isNotNull())
    tagged = lambda tag, **columns: F.collect_list(F.when(F.col("tag") == tag, F.struct(*[F.col(c).alias(n) for n, c in columns.items()])))
    found = rows.groupBy("id").agg(
        F.count_if(F.col("tag") == "TARGETID").cast("int").alias("times"), tagged("TARGNAME", name="value").alias("names"),
        tagged("INDICATI", phase="value", label="value2").alias("indications"))
    nameless = F.array(F.struct(F.lit(None).cast("string").alias("name")))
    return found.where("times > 0").withColumn("names", F.when(F.size("names") > 0, F.col("names")).otherwise(nameless))


def ttd_indications(lines: DataFrame) -> DataFrame:
    """One wide record per indication line of a known target, with the target's name."""
    named = ttd_targets(lines).select("id", "indications", F.inline("names"))
    return named.select(F.col("id").alias("target_id"), F.col("name").alias("target_name"), F.inline("indications"))


def icd11_label_parse(lines: DataFrame) -> DataFrame:
    """Each distinct indication label parsed into a name and namespaced codes."""
    labels = (
        _tag(ttd_rows(lines, TTD_DISEASE_PREFIX), "INDICATI")
        .where(F.col("value2").isNotNull())
        .select(F.col("value2").alias("label"))
        .distinct()
    )
    parsed = labels.select("label", parse_coded_label(F.col("label")).alias("p"))
    return parsed.select(
        "label",
        F.col("p.disease_name").alias("disease_name"),
        F.explode("p.disease_ids").alias("disease_id"),
    ).distinct()


def ttd_target_disease(lines: DataFrame, corrected: bool = False) -> DataFrame:
    """Drug-target indications with ICD-11 codes and the targets' proteins.

    Only ids with a ``TARGETID`` row count, and ids without indications
    give nothing. The legacy default joins a target's phases and labels
    back separately on the target id, so n indications give n² pairs; the
    default keeps that, while ``corrected`` keeps each phase with the
    label of its own line.
    """
    repeated = ttd_targets(lines).select("id", "names", "indications", F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("time"))
    named = repeated.select("id", "indications", F.inline("names")).withColumnRenamed("name", "gene_name")
    if corrected:
        pairs = named.select("id", "gene_name", F.inline("indications"))
    else:
        phases = named.select("id", "gene_name", "indications", F.explode("indications.phase").alias("phase"))
        pairs = phases.select("id", "gene_name", "phase", F.explode("indications.label").alias("label"))
    parsed = pairs.select("id", "gene_name", F.col("phase").alias("phase_evidence"), parse_coded_label(F.col("label")).alias("p"))
    exploded = parsed.select(
        "id",
        "gene_name",
        "phase_evidence",
        F.col("p.disease_name").alias("disease_name"),
        F.explode("p.disease_ids").alias("disease_id"),
    )
    prot = ttd_target_proteins(lines).withColumnRenamed("target_id", "pid")
    out = exploded.join(prot, exploded["id"] == prot["pid"], "left")
    return out.select(*TTD_COLUMNS)

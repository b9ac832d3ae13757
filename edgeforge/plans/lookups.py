"""Stage 0: lookup tables that the edge jobs translate identifiers through.

* ``entrez_genes``: one row per gene and Ensembl reference, with the
  nomenclature id and the gene's human protein accessions attached.
* ``uniprot_proteins``: protein entries under the lookup's column names.
* ``string_proteins``: network protein id (taxon prefix removed) per symbol.
* ``hgnc_lookup``, ``gene_protein_accessions``: the two attribute lookups
  that ``entrez_genes`` joins on.
* ``ensembl_gene_map``, ``gene_string_crosswalk``, ``gene_alias_table``:
  mappings derived from the stored lookups for the edge jobs.
* ``export_snapshot_table``: the missing-value rule applied when the
  gene-disease database snapshot is exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeforge.functions.text import (
    after_last,
    concat_strict,
    has_prefix_ci,
    nullify,
    nullify_containing,
    replace_literal,
    split_literal,
)
from edgeforge.operators.identifiers import alias_table, compose_crosswalk, enrich
from edgeforge.operators.records import collect_first_seen
from edgeforge.sources.lines import field, files_with_prefix, headed_records

HUMAN_TAXON = 9606

ENTREZ_GENES_COLUMNS = [
    "gene_id",
    "gene_name",
    "gene_symbol",
    "chromosome",
    "map_location",
    "type_of_gene",
    "alternative_symbols",
    "synonym",
    "ensembl_id",
    "hgnc_id",
    "protein_accession",
]


def hgnc_lookup(lines: DataFrame) -> DataFrame:
    """Nomenclature id and approved symbol from the nomenclature lists."""
    recs = headed_records(files_with_prefix(lines, "hgnc/protein_coding_genes_"))
    return recs.select(field("hgnc_id").alias("hgnc_id"), field("symbol").alias("gene_symbol"))


def gene_protein_accessions(accessions: DataFrame) -> DataFrame:
    """Each human gene's distinct protein accessions in file order, PIPE-joined."""
    human = accessions.where(
        (F.col("tax_id") == HUMAN_TAXON) & (F.col("protein_accession") != "-")
    ).select("gene_id", "protein_accession", "line_no")
    firsts = collect_first_seen(human, "gene_id", "protein_accession", "line_no", "_accs")
    return firsts.select("gene_id", F.array_join("_accs", "|").alias("protein_accession"))


def entrez_genes(gene_info: DataFrame, hgnc: DataFrame, accessions: DataFrame) -> DataFrame:
    """The gene lookup: one row per gene and Ensembl cross-reference.

    ``synonym`` is built before ``-`` is nulled, so ``'-|-'`` survives.
    The nomenclature id is matched by symbol and the accessions by gene
    id, both as left joins, so no gene is lost and repeated matches add
    rows.
    """
    refs = F.filter(split_literal(F.col("dbxrefs"), "|"), lambda p: has_prefix_ci(p, "ensembl"))
    genes = gene_info.select(
        F.col("gene_id"),
        F.col("description").alias("gene_name"),
        F.col("symbol").alias("gene_symbol"),
        "chromosome",
        "map_location",
        "type_of_gene",
        replace_literal(F.col("synonyms"), "|", ";").alias("alternative_symbols"),
        concat_strict(F.col("full_name"), F.col("other_designations"), sep="|").alias("synonym"),
        F.explode(refs).alias("ensembl_id"),
    )
    text_cols = [c for c in genes.columns if c != "gene_id"]
    genes = genes.select("gene_id", *[nullify(F.col(c), "-").alias(c) for c in text_cols])
    genes = enrich(genes, hgnc, "gene_symbol", "gene_symbol", {"hgnc_id": "hgnc_id"})
    genes = enrich(genes, gene_protein_accessions(accessions), "gene_id", "gene_id",
                   {"protein_accession": "protein_accession"})
    return genes.select(*ENTREZ_GENES_COLUMNS)


def uniprot_proteins(entries: DataFrame) -> DataFrame:
    """Protein entries copied unchanged under the lookup's column names."""
    return entries.select(
        F.col("entry").alias("uniprot_id"),
        F.col("entry_name").alias("uniprot_entry_name"),
        F.col("protein_names").alias("protein_name"),
        "reviewed",
        F.col("length").cast("long").alias("length"),
        F.col("gene_names_primary").alias("gene_symbol"),
        "pathway",
    )


def string_proteins(lines: DataFrame) -> DataFrame:
    """Symbol-to-network-protein lookup; the taxon prefix is removed from ids."""
    recs = headed_records(files_with_prefix(lines, "string/protein_info_"))
    return recs.select(
        field("preferred_name").alias("gene_symbol"),
        after_last(field("#string_protein_id"), ".").alias("string_id"),
    )


def ensembl_gene_map(genes: DataFrame) -> DataFrame:
    """``(gene_id, ensembl_id)`` with the namespace removed; repeats kept."""
    return genes.select("gene_id", after_last(F.col("ensembl_id"), ":").alias("ensembl_id"))


def gene_string_crosswalk(genes: DataFrame, proteins: DataFrame) -> DataFrame:
    """Gene id to network protein id through the shared symbol; all combinations."""
    return compose_crosswalk(genes, proteins, a="gene_id", b="gene_symbol", c="string_id")


def gene_alias_table(genes: DataFrame, corrected: bool = False) -> DataFrame:
    """Name-to-gene table: symbol, alternative symbols and accessions.

    Alternative symbols are stored joined by ``;``. The default splits
    them on PIPE, as the legacy alias tables were built, so a gene with several
    aliases gets one unusable ``'A;B'`` name; ``corrected`` splits on ``;``.
    """
    return alias_table(genes, list_sep=";" if corrected else "|")


def export_snapshot_table(df: DataFrame, corrected: bool = False) -> DataFrame:
    """Apply the snapshot's missing-value rule to every text column.

    Default: a cell containing ``NA`` anywhere becomes null (so ``DNA
    repair`` is lost too, matching legacy exports). Corrected: only a
    cell exactly equal to ``NA``.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = nullify(c, "NA") if corrected else nullify_containing(c, "NA")
        cols.append(c.alias(f.name))
    return df.select(*cols)

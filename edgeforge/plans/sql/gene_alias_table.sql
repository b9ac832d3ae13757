-- uses: entrez_genes
SELECT gene_id, gene_symbol FROM entrez_genes
UNION ALL SELECT gene_id, unnest(string_split(alternative_symbols, '|')) AS gene_symbol FROM entrez_genes
UNION ALL SELECT gene_id, unnest(string_split(protein_accession, '|')) AS gene_symbol FROM entrez_genes

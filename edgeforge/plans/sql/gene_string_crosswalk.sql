-- uses: entrez_genes, string_proteins
SELECT e.gene_id, s.string_id FROM entrez_genes e JOIN string_proteins s ON e.gene_symbol = s.gene_symbol

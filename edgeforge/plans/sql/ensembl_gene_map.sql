-- uses: entrez_genes
SELECT gene_id, string_split(ensembl_id, ':')[-1] AS ensembl_id FROM entrez_genes

-- uses: entrez_genes, uniprot_proteins, string_proteins
SELECT 'entrez_genes' AS table_name, count(*) AS row_count FROM entrez_genes
UNION ALL SELECT 'uniprot_proteins', count(*) FROM uniprot_proteins
UNION ALL SELECT 'string_proteins', count(*) FROM string_proteins
UNION ALL SELECT 'disgenet_network', count(*) FROM disgenet_network
UNION ALL SELECT 'disgenet_genes', count(*) FROM disgenet_genes
UNION ALL SELECT 'disgenet_diseases', count(*) FROM disgenet_diseases

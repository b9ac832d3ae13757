-- uses: gene_gene_edges
SELECT gene_id_1 AS id FROM gene_gene_edges WHERE gene_id_1 IS NOT NULL
UNION SELECT gene_id_2 FROM gene_gene_edges WHERE gene_id_2 IS NOT NULL

-- uses: gene_gene_edges
SELECT DISTINCT least(gene_id_1, gene_id_2) AS a, greatest(gene_id_1, gene_id_2) AS b
FROM gene_gene_edges WHERE gene_id_1 <> gene_id_2

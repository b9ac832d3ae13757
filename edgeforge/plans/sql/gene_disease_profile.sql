-- uses: gene_disease_edges
SELECT gene_id, count(DISTINCT disease_id) AS diseases, count(DISTINCT resource) AS resources, count(*) AS edge_rows
FROM gene_disease_edges WHERE gene_id IS NOT NULL GROUP BY gene_id

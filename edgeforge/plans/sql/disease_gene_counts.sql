-- uses: gene_disease_edges
SELECT resource, disease_id, count(DISTINCT gene_id) AS genes, count(DISTINCT protein_id) AS proteins,
       count(*) AS edge_rows
FROM gene_disease_edges WHERE disease_id IS NOT NULL GROUP BY resource, disease_id

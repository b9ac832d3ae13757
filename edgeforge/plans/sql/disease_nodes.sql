-- uses: gene_disease_edges
SELECT disease_id, list_sort(list_distinct(list(resource))) AS resources, count(*) AS edge_rows
FROM gene_disease_edges WHERE disease_id IS NOT NULL GROUP BY disease_id

-- uses: gene_gene_edges
SELECT gene_id_1, gene_id_2, list_sort(list_distinct(list(resource))) AS resources,
       count(DISTINCT resource) AS n_resources, count(*) AS n_rows
FROM gene_gene_edges GROUP BY gene_id_1, gene_id_2

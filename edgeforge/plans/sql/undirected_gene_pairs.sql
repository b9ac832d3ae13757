-- uses: gene_gene_edges
SELECT least(gene_id_1, gene_id_2) AS gene_a, greatest(gene_id_1, gene_id_2) AS gene_b,
       count(DISTINCT resource) AS n_resources, count(*) AS n_rows,
       coalesce(bool_or(gene_id_1 < gene_id_2) AND bool_or(gene_id_1 > gene_id_2), false) AS both_directions
FROM gene_gene_edges GROUP BY 1, 2

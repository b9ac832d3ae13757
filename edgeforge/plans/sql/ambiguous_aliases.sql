-- uses: gene_alias_table
WITH d AS (SELECT DISTINCT gene_symbol, gene_id FROM gene_alias_table WHERE gene_symbol IS NOT NULL AND gene_id IS NOT NULL)
SELECT gene_symbol AS alias, count(*) AS n_genes, list_sort(list(gene_id)) AS gene_ids
FROM d GROUP BY gene_symbol HAVING count(*) >= 2

-- uses: gene_gene_edges
WITH ends AS (
  SELECT unnest(list_distinct([gene_id_1, gene_id_2])) AS gene_id FROM gene_gene_edges
), total AS (SELECT count(*) AS r FROM gene_gene_edges)
SELECT gene_id, count(*) / (SELECT r FROM total) AS share_estimate
FROM ends WHERE gene_id IS NOT NULL GROUP BY gene_id HAVING count(*) / (SELECT r FROM total) >= 0.01

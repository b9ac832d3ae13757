-- uses: gene_gene_edges
WITH inc AS (
  SELECT gene_id_1 AS gene_id, gene_id_2 AS other, 1 AS o, 0 AS i FROM gene_gene_edges
  UNION ALL SELECT gene_id_2, gene_id_1, 0, 1 FROM gene_gene_edges
)
SELECT gene_id, count(DISTINCT other) FILTER (WHERE other <> gene_id) AS partners,
       CAST(sum(o) AS BIGINT) AS out_rows, CAST(sum(i) AS BIGINT) AS in_rows
FROM inc WHERE gene_id IS NOT NULL GROUP BY gene_id

-- uses: gene_gene_edges
WITH p AS (
  SELECT DISTINCT resource, least(gene_id_1, gene_id_2) AS gene_a, greatest(gene_id_1, gene_id_2) AS gene_b
  FROM gene_gene_edges WHERE gene_id_1 IS NOT NULL AND gene_id_2 IS NOT NULL
),
s AS (SELECT resource, count(*) AS pairs FROM p GROUP BY resource),
sh AS (
  SELECT x.resource AS ra, y.resource AS rb, count(*) AS shared
  FROM p x JOIN p y ON x.gene_a = y.gene_a AND x.gene_b = y.gene_b AND x.resource < y.resource
  GROUP BY x.resource, y.resource
)
SELECT a.resource AS resource_a, b.resource AS resource_b, a.pairs AS pairs_a, b.pairs AS pairs_b,
       coalesce(sh.shared, 0) AS shared,
       coalesce(sh.shared, 0) / (a.pairs + b.pairs - coalesce(sh.shared, 0)) AS jaccard
FROM s a JOIN s b ON a.resource < b.resource
LEFT JOIN sh ON sh.ra = a.resource AND sh.rb = b.resource

-- uses: gene_links, gene_vertices
WITH t AS (
  SELECT x.a, x.b, y.b AS c FROM gene_links x JOIN gene_links y ON x.b = y.a
  JOIN gene_links z ON z.a = x.a AND z.b = y.b
), per AS (
  SELECT id, count(*) AS n FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY id
), nb AS (
  SELECT id, count(*) AS n FROM (SELECT a AS id FROM gene_links UNION ALL SELECT b FROM gene_links) GROUP BY id
)
SELECT v.id AS gene_id, coalesce(per.n, 0) AS triangles, coalesce(nb.n, 0) AS neighbours
FROM gene_vertices v LEFT JOIN per ON v.id = per.id LEFT JOIN nb ON v.id = nb.id

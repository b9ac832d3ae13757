-- uses: gene_links, gene_vertices
WITH RECURSIVE arcs AS (
  SELECT a AS src, b AS dst FROM gene_links UNION ALL SELECT b, a FROM gene_links
), reach(id, root) AS (
  SELECT id, id FROM gene_vertices
  UNION SELECT arcs.dst, reach.root FROM reach JOIN arcs ON reach.id = arcs.src
), comp AS (
  SELECT id, min(root) AS component_id FROM reach GROUP BY id
)
SELECT id AS gene_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp

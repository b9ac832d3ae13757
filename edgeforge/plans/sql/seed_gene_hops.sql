-- uses: gene_links, gene_vertices
WITH RECURSIVE arcs AS (
  SELECT a AS src, b AS dst FROM gene_links UNION ALL SELECT b, a FROM gene_links
), bfs(id, hops) AS (
  SELECT id, 0 FROM gene_vertices WHERE id = 1 AND id IN (SELECT src FROM arcs)
  UNION
  SELECT arcs.dst, bfs.hops + 1 FROM bfs JOIN arcs ON bfs.id = arcs.src
  WHERE bfs.hops < (SELECT count(*) FROM gene_vertices)
)
SELECT id AS gene_id, min(hops) AS hops FROM bfs GROUP BY id

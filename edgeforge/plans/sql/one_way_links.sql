WITH p AS (SELECT protein1, protein2, count(*) AS rows FROM string_links GROUP BY protein1, protein2)
SELECT a.protein1, a.protein2, a.rows FROM p a
WHERE a.protein1 <> a.protein2
  AND NOT EXISTS (SELECT 1 FROM p b WHERE b.protein1 = a.protein2 AND b.protein2 = a.protein1)

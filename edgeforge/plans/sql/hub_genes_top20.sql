-- uses: gene_degree
WITH top AS (SELECT gene_id, partners FROM gene_degree ORDER BY partners DESC, gene_id ASC LIMIT 20),
sym AS (SELECT gene_id, min(symbol) AS gene_symbol FROM gene_info GROUP BY gene_id)
SELECT row_number() OVER (ORDER BY t.partners DESC, t.gene_id ASC) AS position, t.gene_id, t.partners, s.gene_symbol
FROM top t LEFT JOIN sym s ON t.gene_id = s.gene_id

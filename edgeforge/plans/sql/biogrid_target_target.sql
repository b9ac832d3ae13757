-- uses: biogrid_human_records
WITH s AS (SELECT * FROM biogrid_human_records WHERE score IS NOT NULL),
m AS (SELECT gene_id_1, gene_id_2, min(score) AS low FROM s GROUP BY gene_id_1, gene_id_2),
c AS (SELECT s.* FROM s JOIN m ON s.gene_id_1 = m.gene_id_1 AND s.gene_id_2 = m.gene_id_2 AND s.score = m.low),
k AS (SELECT gene_id_1, gene_id_2 FROM c GROUP BY gene_id_1, gene_id_2 HAVING count(*) = 1)
SELECT c.gene_id_1, c.gene_id_2, c.phenotypes, c.pubmed_evidence, c.score, c.source
FROM c JOIN k ON c.gene_id_1 = k.gene_id_1 AND c.gene_id_2 = k.gene_id_2

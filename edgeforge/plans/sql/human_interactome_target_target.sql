-- uses: ensembl_gene_map
WITH p AS (SELECT DISTINCT ensembl_id_1, ensembl_id_2 FROM screen_pairs)
SELECT m1.gene_id AS gene_id_1, m2.gene_id AS gene_id_2, 'human_interactome' AS source
FROM p
JOIN ensembl_gene_map m1 ON p.ensembl_id_1 = m1.ensembl_id
JOIN ensembl_gene_map m2 ON p.ensembl_id_2 = m2.ensembl_id

-- uses: gene_string_crosswalk
SELECT c1.gene_id AS gene_id_1, c2.gene_id AS gene_id_2, CAST(l.combined_score AS BIGINT) AS combined_score
FROM string_links l
JOIN gene_string_crosswalk c1 ON string_split(l.protein1, '.')[-1] = c1.string_id
JOIN gene_string_crosswalk c2 ON string_split(l.protein2, '.')[-1] = c2.string_id

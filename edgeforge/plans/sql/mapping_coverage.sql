-- uses: gene_alias_table, ensembl_gene_map, entrez_genes, gene_string_crosswalk, jensenlab_target_disease, human_interactome_target_target, pathwaycommons_target_target, string_target_target
WITH pairs AS (SELECT DISTINCT ensembl_id_1, ensembl_id_2 FROM screen_pairs),
links AS (SELECT string_split(protein1, '.')[-1] AS p1, string_split(protein2, '.')[-1] AS p2 FROM string_links)
SELECT 'jensenlab' AS resource, (SELECT count(*) FROM jensen_associations) AS input_rows,
       (SELECT count(*) FROM jensen_associations WHERE gene_symbol IN (SELECT gene_symbol FROM gene_alias_table)) AS mapped_rows,
       (SELECT count(*) FROM jensenlab_target_disease) AS output_rows
UNION ALL SELECT 'human_interactome', (SELECT count(*) FROM pairs),
       (SELECT count(*) FROM pairs WHERE ensembl_id_1 IN (SELECT ensembl_id FROM ensembl_gene_map)
                                   AND ensembl_id_2 IN (SELECT ensembl_id FROM ensembl_gene_map)),
       (SELECT count(*) FROM human_interactome_target_target)
UNION ALL SELECT 'pathwaycommons', (SELECT count(*) FROM pathway_interactions),
       (SELECT count(*) FROM pathway_interactions WHERE participant_a IN (SELECT gene_symbol FROM entrez_genes)
                                                  AND participant_b IN (SELECT gene_symbol FROM entrez_genes)),
       (SELECT count(*) FROM pathwaycommons_target_target)
UNION ALL SELECT 'string', (SELECT count(*) FROM links),
       (SELECT count(*) FROM links WHERE p1 IN (SELECT string_id FROM gene_string_crosswalk)
                                   AND p2 IN (SELECT string_id FROM gene_string_crosswalk)),
       (SELECT count(*) FROM string_target_target)

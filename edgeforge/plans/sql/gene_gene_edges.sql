-- uses: biogrid_target_target, human_interactome_target_target, pathwaycommons_target_target, string_target_target
SELECT 'biogrid' AS resource, gene_id_1, gene_id_2 FROM biogrid_target_target
UNION ALL SELECT 'human_interactome', gene_id_1, gene_id_2 FROM human_interactome_target_target
UNION ALL SELECT 'pathwaycommons', gene_id_1, gene_id_2 FROM pathwaycommons_target_target
UNION ALL SELECT 'string', gene_id_1, gene_id_2 FROM string_target_target

-- uses: ctd_target_disease, disgenet_target_disease, jensenlab_target_disease, psygene_target_disease, ttd_target_disease, biogrid_target_target, human_interactome_target_target, pathwaycommons_target_target, string_target_target
SELECT 'ctd_target_disease' AS table_name, count(*) AS row_count FROM ctd_target_disease
UNION ALL SELECT 'disgenet_target_disease', count(*) FROM disgenet_target_disease
UNION ALL SELECT 'jensenlab_target_disease', count(*) FROM jensenlab_target_disease
UNION ALL SELECT 'psygene_target_disease', count(*) FROM psygene_target_disease
UNION ALL SELECT 'ttd_target_disease', count(*) FROM ttd_target_disease
UNION ALL SELECT 'biogrid_target_target', count(*) FROM biogrid_target_target
UNION ALL SELECT 'human_interactome_target_target', count(*) FROM human_interactome_target_target
UNION ALL SELECT 'pathwaycommons_target_target', count(*) FROM pathwaycommons_target_target
UNION ALL SELECT 'string_target_target', count(*) FROM string_target_target

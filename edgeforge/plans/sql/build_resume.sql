-- uses: stage_0_build, stage_1_build
SELECT * FROM stage_0_build UNION ALL SELECT * FROM stage_1_build

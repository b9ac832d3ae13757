-- uses: pathwaycommons_target_target
SELECT * FROM pathwaycommons_target_target

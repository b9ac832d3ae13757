-- uses: human_interactome_target_target
SELECT * FROM human_interactome_target_target

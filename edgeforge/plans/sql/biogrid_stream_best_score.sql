-- uses: biogrid_target_target_corrected
SELECT * FROM biogrid_target_target_corrected

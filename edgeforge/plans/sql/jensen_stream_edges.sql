-- uses: jensenlab_target_disease
SELECT * FROM jensenlab_target_disease

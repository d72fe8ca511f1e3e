-- uses: evaluation_grid
SELECT * EXCLUDE (month_threshold, subset_size, subset_ltu_prop)
FROM evaluation_grid
LEFT JOIN (SELECT DISTINCT * FROM model_configs) USING (model_id)
LEFT JOIN train_test_configs USING (model_id, train_test_id)

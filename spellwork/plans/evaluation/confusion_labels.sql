-- uses: ranked_spells
SELECT model_id, train_test_id, application_id, list_rank,
    if(list_rank <= 100, if(ltu, 'TP', 'FP'), if(ltu, 'FN', 'TN')) AS class_at_100,
    if(list_rank <= 2000, if(ltu, 'TP', 'FP'), if(ltu, 'FN', 'TN')) AS class_at_2000
FROM ranked_spells

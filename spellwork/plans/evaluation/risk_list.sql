SELECT model_id, train_test_id, application_id,
    row_number() OVER (PARTITION BY model_id, train_test_id ORDER BY prob DESC, application_id) AS list_rank,
    (list_rank + 9) // 10 AS page_no,
    ute_id, prob AS ltu_risk_score, sexo, dfreguesia, dhabilitacao_escolar, candidatura_rinsc, ute_idade,
    ute_estado_civil
FROM (SELECT DISTINCT * FROM model_scores)
JOIN application ON table_index = application_id
WHERE ref_date = (SELECT max(ref_date) FROM model_scores) AND NOT isnan(prob)

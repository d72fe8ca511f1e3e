SELECT ute_id, count(*) AS applications, min(table_index) AS first_application_id,
    arg_min(sexo, table_index) AS sexo, arg_min(ute_idade, table_index) AS ute_idade,
    ute_id IN (SELECT ute_id FROM cancellation) AS has_cancellation,
    ute_id IN (SELECT ute_id FROM category_change) AS has_category_change,
    ute_id IN (SELECT ute_id FROM convocation) AS has_convocation,
    ute_id IN (SELECT ute_id FROM intervention) AS has_intervention,
    ute_id IN (SELECT ute_id FROM interview) AS has_interview
FROM application
GROUP BY ute_id

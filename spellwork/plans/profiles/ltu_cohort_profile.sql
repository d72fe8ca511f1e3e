-- uses: model_dataset_export, registrant_attributes
SELECT ltu, attribute, attribute_value, count(*) AS spells,
    count(*) / sum(count(*)) OVER (PARTITION BY ltu, attribute) AS cohort_share
FROM (
    SELECT * FROM registrant_attributes
    UNION ALL
    SELECT table_index, 'candidatura_estado_anterior', candidatura_estado_anterior FROM application
)
JOIN model_dataset_export USING (application_id)
GROUP BY ltu, attribute, attribute_value

-- The rows of the six register tables as events, with their time where it is readable.
SELECT *,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND left(date_text, 4) BETWEEN '1678' AND '2261' THEN try_cast(date_text AS TIMESTAMP) END AS event_time
FROM (
    SELECT ute_id, anomes, table_index AS movement_index, 'application' AS movement_type,
        candidatura_data AS date_text, dcategoria AS movement_subtype, NULL AS movement_result
    FROM application
    UNION ALL
    SELECT ute_id, anomes, table_index, 'cancellation', anulacao_data, dmotivo_anulacao, NULL FROM cancellation
    UNION ALL
    SELECT ute_id, anomes, table_index, 'category_change', mo_data_movimento, dcategoria_anterior, dcategoria
    FROM category_change
    UNION ALL
    SELECT ute_id, anomes, table_index, 'convocation', convocatoria_em, dtipo_convocatoria, dresultado_convocatoria
    FROM convocation
    UNION ALL
    SELECT ute_id, anomes, table_index, 'intervention', intervencao_data, intervencao_codigo_d, dresultado_intervencao
    FROM intervention
    UNION ALL
    SELECT ute_id, anomes, table_index, 'interview', apresentacao_data, oferta_nr::VARCHAR, dresultado_apresentacao
    FROM interview
)

-- The fields that describe a registrant, in long form.
SELECT table_index AS application_id,
    unnest(['sexo', 'ute_estado_civil', 'dhabilitacao_escolar', 'dcategoria', 'sub_rsi', 'ute_idade']) AS attribute,
    unnest([sexo, ute_estado_civil, dhabilitacao_escolar, dcategoria, sub_rsi, ute_idade::VARCHAR]) AS attribute_value
FROM application

SELECT min(table_index) AS first_index, min(anomes) AS first_anomes, ute_id, convocatoria_em, count(*) AS copies
FROM convocation
GROUP BY ctipo_movimento, dtipo_movimento, mo_data_movimento, convocatoria_em, ute_id, convocatoria_tipo,
    dtipo_convocatoria, convocatoria_resultado, dresultado_convocatoria

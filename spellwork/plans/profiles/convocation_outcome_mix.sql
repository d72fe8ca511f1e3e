SELECT dtipo_convocatoria || '_' || dresultado_convocatoria AS kind_and_result,
    count(*) AS convocations, count(*) / sum(count(*)) OVER () AS share
FROM convocation
GROUP BY kind_and_result

SELECT education, level_no,
    count(*) FILTER (ute_idade < 30) AS age_under_30, count(*) FILTER (ute_idade BETWEEN 30 AND 49) AS age_30_49,
    count(*) FILTER (ute_idade BETWEEN 50 AND 64) AS age_50_64, count(*) FILTER (ute_idade >= 65) AS age_65_plus
FROM (
    SELECT unnest(['NS', 'SL', '04', '06', '09', '11', '12', 'PS', 'LC', 'BM', 'MT', 'DT']) AS education,
        unnest(range(1, 13))::INT AS level_no
)
LEFT JOIN application ON chabilitacao_escolar = education AND starts_with(dcategoria, 'DES')
GROUP BY ALL

-- uses: town_rows
SELECT resident AS id, count(*) FILTER (dated > TIMESTAMP '2016-01-01') AS interactions,
    max(idade) FILTER (recency = 1) AS idade, max(sexo) FILTER (recency = 1) AS sexo,
    max(valor) FILTER (recency = 1 AND sheet = 'escolaridade') AS education,
    max(valor) FILTER (recency = 1 AND sheet = 'situacao_face_trabalho') AS situation,
    count(*) FILTER (recency > 1 AND sheet IN ('escolaridade', 'situacao_face_trabalho')) > 0 AS ambiguous
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY resident, sheet
        ORDER BY dated DESC NULLS LAST, idade DESC, sexo DESC NULLS LAST, valor DESC NULLS LAST
    ) AS recency
    FROM town_rows
)
WHERE resident IN (SELECT id FROM municipe)
GROUP BY resident
HAVING interactions > 0

-- uses: active_resident_profile
SELECT source, sex, education_level, count(*) AS n_records,
    count(*) / sum(count(*)) OVER (PARTITION BY source, sex) AS level_share
FROM (
    SELECT 'town' AS source, CASE sexo WHEN 'feminino' THEN 'F' WHEN 'masculino' THEN 'M' END AS sex,
        CASE
            WHEN education IN (
                '02.º ano', '04.º ano', '06.º ano', '07.º ano', '08.º ano', '09.º ano', '10.º ano', '9º ano', '9ºano'
            ) THEN '<12'
            WHEN education IN ('11.º ano', '12.º ano geral', '12º ano') THEN '12'
            WHEN education IN (
                '12.º ano tecnico-profissional', 'Curso de especializacao tecnologica', 'Bacharelato', 'Licenciatura',
                'Licenciatura Servico Social'
            ) THEN 'Bachelors'
            WHEN education IN ('Mestrado', 'Pos-graduacao', 'Doutoramento') THEN 'Masters+'
        END AS education_level
    FROM active_resident_profile
    UNION ALL
    SELECT 'centre', sexo,
        CASE
            WHEN chabilitacao_escolar IN ('NS', 'SL', '04', '06', '09') THEN '<12'
            WHEN chabilitacao_escolar IN ('11', '12') THEN '12'
            WHEN chabilitacao_escolar IN ('BM', 'LC') THEN 'Bachelors'
            WHEN chabilitacao_escolar IN ('PS', 'MT') THEN 'Masters+'
            WHEN chabilitacao_escolar = 'DT' THEN 'doctoral'
        END
    FROM application
    WHERE starts_with(dcategoria, 'DES')
)
WHERE sex IN ('F', 'M') AND education_level IS NOT NULL
GROUP BY source, sex, education_level

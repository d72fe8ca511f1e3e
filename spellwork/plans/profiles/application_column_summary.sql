-- uses: registration_numbers
WITH numbers AS (
    SELECT sexo, unnest(['ute_idade', 'ute_nr_pessoas_cargo', 'sit_anterior_prof_tempo_pratica']) AS column_name,
        unnest([ute_idade, dependants, former]) AS value
    FROM application
    JOIN registration_numbers USING (table_index)
), texts AS (
    SELECT sexo, column_name, value, count(value) AS n
    FROM (
        SELECT sexo, unnest(['dfreguesia', 'dcpp_pretendida']) AS column_name,
            unnest([dfreguesia, dcpp_pretendida]) AS value
        FROM application
    )
    GROUP BY ALL
)
SELECT sexo, column_name, count(value) AS n_values, count(DISTINCT value) AS n_distinct, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM numbers
GROUP BY ALL
UNION ALL BY NAME
SELECT sexo, column_name, sum(n)::BIGINT AS n_values, count(value) AS n_distinct,
    first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
FROM texts
GROUP BY ALL

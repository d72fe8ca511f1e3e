SELECT row_number() OVER (ORDER BY interventions DESC, measure)::INT AS list_rank, measure, interventions,
    interventions / sum(interventions) OVER () AS top_share
FROM (
    SELECT intervencao_codigo_d AS measure, count(*) AS interventions
    FROM intervention
    GROUP BY measure
    ORDER BY interventions DESC, measure
    LIMIT 10
)

SELECT anomes // 100 AS report_year, count(*) AS interviews,
    count(*) FILTER (dresultado_apresentacao = 'ADMITIDO / COLOCADO') AS placements,
    100 * placements / interviews AS percent_placed
FROM interview
GROUP BY report_year

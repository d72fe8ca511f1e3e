-- uses: register_rows
SELECT source, report_year, count(*) AS n_records, count(DISTINCT ute_id) AS people
FROM (
    SELECT source, ute_id, unnest([(anomes // 100)::VARCHAR, 'total']) AS report_year
    FROM (
        SELECT movement_type AS source, anomes, ute_id FROM register_rows
        UNION ALL
        SELECT 'unemployed_application', anomes, ute_id FROM application WHERE starts_with(dcategoria, 'D')
    )
)
GROUP BY ALL

-- uses: started_applications, clean_spells, event_log_build, clean_events
SELECT *, n / nullif(max(n) FILTER (rule_name = 'raw') OVER (PARTITION BY unit), 0) AS raw_share
FROM (
    SELECT 'applications' AS unit, 'raw' AS rule_name, count(*) AS n FROM application
    UNION ALL
    SELECT 'applications', 'bad_start', count(*) FROM started_applications
    WHERE (app_start_date BETWEEN TIMESTAMP '1980-01-01' AND TIMESTAMP '2016-12-30') IS NOT TRUE
    UNION ALL
    SELECT 'applications', 'employed', count(*) FROM application
    WHERE dcategoria IN ('EMPREGADO', 'EMPREGADO A TEMPO PARCIAL')
    UNION ALL
    SELECT 'applications', 'kept', count(*) FROM clean_spells
    UNION ALL
    SELECT 'people', 'raw', count(DISTINCT ute_id) FROM application
    UNION ALL
    SELECT 'people', 'kept', count(DISTINCT ute_id) FROM clean_spells
    UNION ALL
    SELECT 'events', 'raw', count(*) FROM event_log_build
    UNION ALL
    SELECT 'events', 'orphan', count(*) FROM event_log_build WHERE application_id = -1
    UNION ALL
    SELECT 'events', 'bad_date', count(*) FROM event_log_build
    WHERE (movement_event_date BETWEEN DATE '1980-01-01' AND DATE '2017-06-01') IS NOT TRUE
    UNION ALL
    SELECT 'events', 'kept', count(*) FROM clean_events
)

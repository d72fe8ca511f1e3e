-- uses: event_log_build, clean_spells, clean_events
WITH sizes AS (
    SELECT count(movement_index) AS n
    FROM clean_spells LEFT JOIN clean_events USING (application_id) GROUP BY application_id
)
SELECT 'event_without_spell' AS check_name, count(*) AS n_checked, count(*) FILTER (application_id = -1) AS n_found
FROM event_log_build
UNION ALL
SELECT 'event_of_removed_spell', count(*), count(*) - count(app_start_date)
FROM event_log_build LEFT JOIN clean_spells USING (application_id)
WHERE application_id <> -1
UNION ALL
SELECT 'spell_with_only_application', count(*), count(*) FILTER (n = 1) FROM sizes
UNION ALL
SELECT 'spell_without_event', count(*), count(*) FILTER (n = 0) FROM sizes
UNION ALL
SELECT 'person_differs', count(*), count(*) FILTER (e.ute_id <> s.ute_id)
FROM clean_events e JOIN clean_spells s USING (application_id)

-- uses: action_date_split, start_date_split, active_period_split, spell_outcomes, clean_events
WITH members AS (
    SELECT *,
        count(DISTINCT side) OVER (PARTITION BY split_name, application_id) = 2 AS spell_is_shared,
        count(DISTINCT side) OVER (PARTITION BY split_name, ute_id) = 2 AS person_is_shared
    FROM (
        SELECT 'action_date_split' AS split_name, DATE '2016-01-30' AS action_date, *, 0 AS future_events
        FROM action_date_split
        UNION ALL
        SELECT 'start_date_split', DATE '2015-01-30', application_id, side, n_events, (
            SELECT count(*) FROM clean_events e
            WHERE e.application_id = s.application_id AND movement_event_date >= DATE '2015-01-30'
        )
        FROM start_date_split s
        UNION ALL
        SELECT 'active_period_split', DATE '2015-05-01', *, 0 FROM active_period_split
    )
    JOIN spell_outcomes USING (application_id)
)
SELECT split_name, side, count(application_id) AS spells, count(*) FILTER (spell_is_shared) AS shared_spells,
    count(DISTINCT ute_id) FILTER (person_is_shared) AS shared_people,
    count(*) FILTER (exit_date < action_date) AS already_exited,
    coalesce(sum(n_events), 0)::BIGINT AS n_events, coalesce(sum(future_events), 0)::BIGINT AS future_events
FROM (
    SELECT split_name, unnest(['train', 'test']) AS side
    FROM unnest(['action_date_split', 'start_date_split', 'active_period_split']) splits (split_name)
)
LEFT JOIN members USING (split_name, side)
GROUP BY ALL

-- uses: spell_exits, clean_events
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(app_start_date)), max(app_start_date), INTERVAL 1 MONTH))
        AS opening
    FROM spell_exits
), contacts AS (
    SELECT DISTINCT application_id, date_trunc('month', movement_event_date) AS opening, true AS was_contacted
    FROM clean_events
    WHERE movement_type IN ('convocation', 'intervention', 'interview')
), seen AS (
    SELECT *, opening + INTERVAL 1 MONTH AS closing, coalesce(exit_date >= closing, true) AS is_open,
        date_trunc('month', exit_date) = opening AS exits
    FROM months
    JOIN spell_exits ON app_start_date < opening + INTERVAL 1 MONTH
    LEFT JOIN contacts USING (application_id, opening)
)
SELECT opening::DATE AS month_start,
    count(*) FILTER (app_start_date >= opening) AS opened,
    count(*) FILTER (exits AND placement_date = exit_date) AS placed,
    count(*) FILTER (exits) - placed AS cancelled,
    count(*) FILTER (is_open) AS open_spells,
    count(DISTINCT ute_id) FILTER (is_open) AS open_people,
    count(*) FILTER (is_open AND epoch(closing) - epoch(app_start_date) >= 12 * 2629746) AS long_term,
    count(*) FILTER (is_open AND was_contacted) AS contacted
FROM seen
GROUP BY opening

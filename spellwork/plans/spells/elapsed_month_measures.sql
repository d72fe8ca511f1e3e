-- uses: spell_exits
WITH RECURSIVE steps AS (
    SELECT application_id, app_start_date AS reached, last_active_date, 0 AS taken FROM spell_exits
    UNION ALL
    SELECT application_id, reached + to_days(day(last_day(reached))::INT), last_active_date, taken + 1
    FROM steps
    WHERE reached + to_days(day(last_day(reached))::INT) <= last_active_date
)
SELECT application_id,
    length_months AS average_months,
    floor((epoch(last_active_date) - epoch(app_start_date)) / (30 * 86400))::INT AS blocks_of_30,
    (SELECT max(taken) FROM steps WHERE steps.application_id = s.application_id) AS stepped_months,
    (datediff('month', app_start_date, last_active_date) + 2)::INT AS calendar_span
FROM spell_exits s

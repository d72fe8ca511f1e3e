-- uses: logged_rows
SELECT application_id, lag(application_id) OVER person AS previous_id, anomes AS start_period,
    lag(first_cancelled) OVER person AS cancelled_period,
    12 * (start_period // 100 - cancelled_period // 100) + start_period % 100 - cancelled_period % 100 AS gap_months
FROM logged_rows
JOIN (
    SELECT application_id, min(anomes) AS first_cancelled
    FROM logged_rows WHERE movement_type = 'cancellation' GROUP BY ALL
) USING (application_id)
WHERE movement_type = 'application'
WINDOW person AS (PARTITION BY ute_id ORDER BY anomes, movement_event_date NULLS FIRST, movement_index)
QUALIFY previous_id IS NOT NULL

-- uses: event_log_build
SELECT movement_type, movement_index, ute_id, movement_event_date, row_number() OVER person AS event_no,
    count(*) FILTER (movement_type = 'application') OVER person AS session_no, application_id = -1 AS headless
FROM event_log_build
WINDOW person AS (PARTITION BY ute_id ORDER BY movement_event_date NULLS FIRST, movement_type, movement_index)

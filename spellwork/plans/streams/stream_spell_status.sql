-- uses: event_log_build
WITH dated AS (
    SELECT * FROM event_log_build WHERE movement_event_date BETWEEN DATE '1980-01-01' AND DATE '2017-06-01'
), latest AS (
    SELECT ute_id, movement_index AS application_id, movement_event_date AS start_day
    FROM dated
    WHERE movement_type = 'application'
    QUALIFY row_number() OVER (PARTITION BY ute_id ORDER BY movement_event_date DESC, movement_index DESC) = 1
)
SELECT l.*, movement_event_date AS exit_date,
    CASE movement_type WHEN 'cancellation' THEN 'cancelled' WHEN 'interview' THEN 'placed' ELSE 'open' END AS status
FROM latest l
LEFT JOIN dated e ON e.ute_id = l.ute_id AND movement_event_date >= start_day
    AND (movement_type = 'cancellation' OR movement_type = 'interview' AND movement_result = 'ADMITIDO / COLOCADO')
QUALIFY row_number() OVER (PARTITION BY l.ute_id ORDER BY movement_event_date, movement_type) = 1

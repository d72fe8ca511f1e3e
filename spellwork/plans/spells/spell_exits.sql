-- uses: clean_events
SELECT application_id, ute_id, app_start_date,
    min(movement_event_date) FILTER (movement_type = 'cancellation') AS cancellation_date,
    min(movement_event_date) FILTER (movement_type = 'interview' AND movement_result = 'ADMITIDO / COLOCADO')
        AS placement_date,
    least(cancellation_date, placement_date) AS exit_date,
    coalesce(exit_date, DATE '2017-06-01') AS last_active_date,
    (epoch(last_active_date) - epoch(app_start_date)) / 2629746 AS length_months
FROM clean_events
GROUP BY application_id, ute_id, app_start_date

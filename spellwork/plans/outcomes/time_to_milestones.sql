-- uses: clean_events
SELECT application_id,
    coalesce(list(movement_event_date ORDER BY movement_event_date) FILTER (movement_type = 'interview'), [])
        AS interview_dates,
    min(waited) FILTER (movement_type = 'interview') AS months_to_interview,
    min(waited) FILTER (movement_type = 'interview' AND movement_result = 'ADMITIDO / COLOCADO') AS months_to_placement,
    months_to_interview = months_to_placement AS same_month
FROM (SELECT *, datediff('month', app_start_date, movement_event_date)::INT AS waited FROM clean_events)
GROUP BY application_id

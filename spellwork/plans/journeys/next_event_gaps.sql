-- uses: clean_events
SELECT movement_type, movement_index,
    coalesce(arg_min(movement_type, (movement_event_date, movement_type)) OVER (
        PARTITION BY ute_id ORDER BY movement_event_date RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND UNBOUNDED FOLLOWING
    ), 'end') AS next_movement_type,
    nullif(lead(movement_event_date) OVER (
        PARTITION BY ute_id ORDER BY movement_event_date, movement_type, movement_index
    ) - movement_event_date, 0)::INT AS days_until_next_event
FROM clean_events

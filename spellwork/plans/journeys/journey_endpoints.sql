-- uses: event_log_build
SELECT ute_id, types[1] AS first_type, types[2] AS second_type, types[-1] AS last_type, months_in_system
FROM (
    SELECT ute_id, list(movement_type ORDER BY movement_event_date, movement_type, movement_index) AS types,
        datediff('month', min(movement_event_date), max(movement_event_date))::INT AS months_in_system
    FROM event_log_build
    WHERE movement_event_date BETWEEN DATE '1980-01-01' AND DATE '2017-06-01'
    GROUP BY ute_id
)

-- uses: exit_classification, next_event_gaps, clean_events
SELECT exit_reason, next_movement_type, count(*) AS exits, count(DISTINCT application_id) AS spells,
    count(DISTINCT application_id) FILTER (continues) AS spells_continuing
FROM exit_classification
JOIN next_event_gaps USING (movement_type, movement_index)
JOIN (
    SELECT movement_type, movement_index,
        lead(true) OVER (PARTITION BY application_id ORDER BY movement_event_date, movement_type, movement_index)
            AS continues
    FROM clean_events
) USING (movement_type, movement_index)
GROUP BY ALL

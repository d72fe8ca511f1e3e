-- Register rows with the day they are filed under and their spell.
-- uses: register_rows
SELECT *,
    coalesce(last_value(if(movement_type = 'application', movement_index, NULL) IGNORE NULLS) OVER (
        PARTITION BY ute_id ORDER BY movement_event_date NULLS FIRST, movement_type, movement_index
    ), -1) AS application_id
FROM (
    SELECT *, if(date_text = '', NULL, coalesce(event_time::DATE, DATE '1900-01-01')) AS movement_event_date
    FROM register_rows
)

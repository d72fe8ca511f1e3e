-- uses: logged_rows
WITH delivered AS (
    SELECT *,
        CASE WHEN anomes <= 201412 THEN 1 WHEN anomes <= 201512 THEN 2 WHEN anomes <= 201612 THEN 3 ELSE 4 END
            AS delivery
    FROM logged_rows
)
SELECT ute_id, movement_event_date, application_id, movement_type, movement_subtype, movement_result, movement_index,
    delivery,
    coalesce(last_value(if(movement_type = 'application', movement_index, NULL) IGNORE NULLS) OVER (
        PARTITION BY merged_up_to, ute_id ORDER BY movement_event_date NULLS FIRST, movement_type, movement_index
    ), -1) AS first_application_id
FROM (SELECT *, unnest(range(delivery, 5)) AS merged_up_to FROM delivered)
QUALIFY merged_up_to = delivery

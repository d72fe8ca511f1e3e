-- uses: logged_rows
SELECT ute_id, movement_event_date, application_id, movement_type, movement_subtype, movement_result, movement_index
FROM logged_rows

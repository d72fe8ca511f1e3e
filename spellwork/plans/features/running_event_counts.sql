-- uses: clean_events
SELECT DISTINCT application_id, movement_event_date,
    count(*) OVER so_far AS movements,
    count(*) FILTER (movement_type = 'category_change') OVER so_far AS cat_changes_so_far,
    count(*) FILTER (movement_type = 'convocation') OVER so_far AS convocations_so_far,
    count(*) FILTER (movement_type = 'intervention') OVER so_far AS interventions_so_far,
    count(*) FILTER (movement_type = 'interview') OVER so_far AS interviews_so_far
FROM clean_events
WINDOW so_far AS (PARTITION BY application_id ORDER BY movement_event_date)

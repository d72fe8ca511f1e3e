-- uses: clean_events
SELECT application_id, ute_id,
    bool_or(early AND movement_type = 'cancellation') AS cancelled_before_12mo,
    bool_or(early AND movement_type = 'interview' AND movement_result = 'ADMITIDO / COLOCADO') AS placed_before_12mo,
    NOT (cancelled_before_12mo OR placed_before_12mo) AS ltu,
    count(*) FILTER (movement_type = 'application') AS n_application,
    count(*) FILTER (movement_type = 'cancellation') AS n_cancellation,
    count(*) FILTER (movement_type = 'category_change') AS n_category_change,
    count(*) FILTER (movement_type = 'convocation') AS n_convocation,
    count(*) FILTER (movement_type = 'intervention') AS n_intervention,
    count(*) FILTER (movement_type = 'interview') AS n_interview
FROM (SELECT *, epoch(movement_event_date) - epoch(app_start_date) < 12 * 2629746 AS early FROM clean_events)
WHERE app_start_date <= TIMESTAMP '2016-04-30'
GROUP BY application_id, ute_id

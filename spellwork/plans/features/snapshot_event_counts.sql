-- uses: snapshot_panel, clean_events
SELECT p.application_id, ref_date,
    count(movement_index) AS movements,
    count(*) FILTER (movement_type = 'category_change') AS cat_changes_so_far,
    count(*) FILTER (movement_type = 'convocation') AS convocations_so_far,
    count(*) FILTER (movement_type = 'intervention') AS interventions_so_far,
    count(*) FILTER (movement_type = 'interview') AS interviews_so_far,
    floor((epoch(ref_date) - epoch(p.app_start_date)) / (30 * 86400))::BIGINT AS months_so_far
FROM snapshot_panel p
LEFT JOIN clean_events e
    ON e.application_id = p.application_id AND movement_event_date <= ref_date
        AND movement_event_date < DATE '2016-01-30'
GROUP BY p.application_id, ref_date, p.app_start_date

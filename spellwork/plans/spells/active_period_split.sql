-- uses: clean_spells, clean_events
SELECT s.application_id, side, count(movement_index) AS n_events
FROM clean_spells s
JOIN (
    VALUES ('train', TIMESTAMP '2014-05-01', TIMESTAMP '2014-10-30 12:00:00'),
        ('test', TIMESTAMP '2014-10-30 12:00:00', TIMESTAMP '2015-05-01')
) periods (side, opens, closes) ON s.app_start_date >= opens AND s.app_start_date < closes
LEFT JOIN clean_events e
    ON e.application_id = s.application_id AND movement_event_date >= opens AND movement_event_date < closes
GROUP BY s.application_id, side
HAVING count(*) FILTER (
    movement_type = 'cancellation' OR movement_type = 'interview' AND movement_result = 'ADMITIDO / COLOCADO'
) = 0

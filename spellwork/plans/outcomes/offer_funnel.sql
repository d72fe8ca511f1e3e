-- uses: event_log_build
SELECT stage_no, stage, count(application_id) AS n_events, count(DISTINCT application_id) AS spells
FROM (
    VALUES (1, 'registered', 'application'), (2, 'called', 'convocation'),
        (3, 'interviewed', 'interview'), (4, 'placed', 'interview')
) stages (stage_no, stage, event_type)
LEFT JOIN event_log_build ON movement_type = event_type AND application_id <> -1
    AND (stage <> 'called' OR movement_subtype = 'OFERTA')
    AND (stage <> 'placed' OR movement_result = 'ADMITIDO / COLOCADO')
GROUP BY ALL

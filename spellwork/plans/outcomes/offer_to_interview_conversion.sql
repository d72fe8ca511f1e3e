-- uses: event_log_build
SELECT count(*) AS offers, count(*) FILTER (next_type = 'interview') AS followed,
    followed / nullif(offers, 0) AS conversion
FROM (
    SELECT *, lead(movement_type) OVER (
        PARTITION BY ute_id ORDER BY movement_event_date NULLS FIRST, movement_type, movement_index
    ) AS next_type
    FROM event_log_build
    WHERE application_id <> -1
        AND (movement_type IN ('application', 'interview')
            OR movement_type = 'convocation' AND movement_subtype = 'OFERTA')
)
WHERE movement_type = 'convocation' AND movement_result = 'APRESENTADO'

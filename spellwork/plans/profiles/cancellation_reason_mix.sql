-- uses: clean_events
SELECT *, cancellations / sum(cancellations) OVER (PARTITION BY event_year) AS year_share
FROM (
    SELECT year(movement_event_date)::INT AS event_year, movement_subtype AS reason, count(*) AS cancellations
    FROM clean_events
    WHERE movement_type = 'cancellation'
    GROUP BY ALL
)

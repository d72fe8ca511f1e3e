-- uses: clean_events
SELECT min_months, count(span) AS spells, count(*) FILTER (span >= min_months) AS long_spells,
    long_spells / nullif(spells, 0) AS long_share
FROM unnest([12, 24, 36, 60]) thresholds (min_months)
LEFT JOIN (
    SELECT (epoch(max(movement_event_date)) - epoch(min(movement_event_date))) / 2629746 AS span
    FROM clean_events
    WHERE app_start_date <= TIMESTAMP '2015-04-30'
    GROUP BY application_id
) ON true
GROUP BY min_months

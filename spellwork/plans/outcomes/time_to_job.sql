-- uses: clean_events
WITH hires AS (
    SELECT (20 * days_since_start + 10) // 1501 AS bin_no,
        application_id IN (
            SELECT application_id FROM clean_events
            WHERE movement_type = 'intervention' AND contains(movement_subtype, 'MODULAR')
        ) AS trained
    FROM clean_events
    WHERE movement_type = 'cancellation' AND contains(movement_subtype, 'OUTREM') AND year(app_start_date) >= 2007
)
SELECT cohort, bins.bin_no, count(*) FILTER (hires.bin_no = bins.bin_no) AS cancellations,
    count(trained) AS cohort_total
FROM (SELECT range::INT AS bin_no, unnest(['all', 'modular']) AS cohort FROM range(20)) bins
LEFT JOIN hires ON cohort = 'all' OR trained
GROUP BY cohort, bins.bin_no

-- uses: model_dataset_export, demographic_numbers
WITH bins AS (
    SELECT *, unnest([false, true]) AS ltu
    FROM (
        SELECT 'age' AS measure, range AS bin_no, 15 + range AS bin_start, 1 AS width, 80 AS top FROM range(65)
        UNION ALL
        SELECT 'time_since_exit', range, 40 * range, 40, 400 FROM range(10)
    )
), measured AS (
    SELECT ltu, unnest(['age', 'time_since_exit']) AS measure, unnest([age, time_since_exit]) AS value
    FROM model_dataset_export
    JOIN demographic_numbers USING (application_id)
)
SELECT b.ltu, b.measure, bin_no::INT AS bin_no, bin_start::INT AS bin_start, count(value) AS spells,
    count(value) / width / nullif(sum(count(value)) OVER (PARTITION BY b.ltu, b.measure), 0) AS density
FROM bins b
LEFT JOIN measured m ON m.ltu = b.ltu AND m.measure = b.measure AND value >= bin_start
    AND (value < bin_start + width OR value = top AND bin_start + width = top)
GROUP BY b.ltu, b.measure, bin_no, bin_start, width

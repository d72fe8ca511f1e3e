-- uses: exit_classification
SELECT 'placed' AS set_a, set_b, size_a, size_b, size_a + size_b - size_either AS size_both, size_either
FROM (
    SELECT count(DISTINCT application_id) FILTER (job_path = 'through_centre') AS size_a,
        unnest(['job_cancelled', 'cancelled']) AS set_b,
        unnest([
            count(DISTINCT application_id) FILTER (job_path = 'outside'),
            count(DISTINCT application_id) FILTER (movement_type = 'cancellation')
        ]) AS size_b,
        unnest([count(DISTINCT application_id) FILTER (job_path IS NOT NULL), count(DISTINCT application_id)])
            AS size_either
    FROM exit_classification
    WHERE days_since_start <= 365
)

-- uses: exit_classification, clean_spells
WITH cohort AS (SELECT * FROM clean_spells WHERE app_start_date < DATE '2015-04-01')
SELECT job_path, if(days_until_next < 365, 'returned', 'held_on') AS placement_length,
    count(*) AS spells, count(DISTINCT ute_id) AS people, count(*) / (SELECT count(*) FROM cohort) AS cohort_share
FROM (
    SELECT *
    FROM exit_classification
    JOIN cohort USING (application_id)
    WHERE exit_reason = 'found_job' AND days_since_start <= 365
    QUALIFY exit_no = max(exit_no) OVER (PARTITION BY application_id)
)
GROUP BY job_path, placement_length

-- uses: register_rows, person_timelines
SELECT movement_type AS first_type, count(*) AS people, count(*) / sum(count(*)) OVER () AS cohort_share
FROM person_timelines
WHERE event_no = 1 AND ute_id NOT IN (SELECT ute_id FROM register_rows WHERE anomes <= 201012)
GROUP BY movement_type

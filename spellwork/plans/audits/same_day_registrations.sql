-- uses: clean_spells
SELECT ute_id, app_start_date::DATE AS start_day, count(*) AS registrations, count(*) - 1 AS surplus,
    min(application_id) AS first_id, max(application_id) AS last_id
FROM clean_spells
GROUP BY ALL
HAVING count(*) > 1

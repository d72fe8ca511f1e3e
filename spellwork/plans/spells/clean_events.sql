-- uses: event_log_build, clean_spells
SELECT e.*, app_start_date, (movement_event_date - app_start_date::DATE)::INT AS days_since_start
FROM event_log_build e
JOIN clean_spells USING (application_id)
WHERE movement_event_date BETWEEN DATE '1980-01-01' AND DATE '2017-06-01'

-- uses: spell_outcomes
SELECT application_id, exit_date < DATE '2016-01-30' AS exited, early_exit_date >= DATE '2016-01-30' AS ltu
FROM spell_outcomes
WHERE app_start_date < DATE '2016-01-30'

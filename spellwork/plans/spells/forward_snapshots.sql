-- uses: spell_outcomes
SELECT application_id, month_no::INT AS month_no, app_start_date + to_months(month_no::INT) AS ref_time
FROM (SELECT *, unnest(range(12 * (2016 - year(app_start_date)))) AS month_no FROM spell_outcomes)
WHERE ref_time < least(exit_date, DATE '2015-05-01')

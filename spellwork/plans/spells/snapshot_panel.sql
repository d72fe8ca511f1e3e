-- uses: action_date_panels
SELECT application_id, ref_date, side, app_start_date, ltu
FROM action_date_panels
WHERE action_date = DATE '2016-01-30' AND train_days = 730

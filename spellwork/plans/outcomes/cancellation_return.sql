-- uses: exit_classification, clean_spells
SELECT application_id, movement_event_date AS cancellation_date, dmotivo_anulacao AS reason, days_until_next,
    coalesce(days_until_next <= 365, false) AS reappears
FROM exit_classification
JOIN clean_spells USING (application_id)
JOIN cancellation ON table_index = movement_index
WHERE exit_reason = 'non_job_cancel' AND app_start_date < DATE '2015-04-01'
QUALIFY exit_no = max(exit_no) OVER (PARTITION BY application_id)

-- uses: action_date_split_events
SELECT application_id, side, count(*) AS n_events FROM action_date_split_events GROUP BY application_id, side

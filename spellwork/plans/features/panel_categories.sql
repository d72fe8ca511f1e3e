-- The categorical features of the snapshot panel in long form.
-- uses: snapshot_panel, demographic_recodes, demographic_numbers, occupation_groups
SELECT application_id, ref_date, side, category, level
FROM (
    UNPIVOT (
        SELECT * EXCLUDE (age, time_since_exit, number_dependents, experience_intended_prof, experience_prev_prof)
        FROM demographic_recodes
        JOIN demographic_numbers USING (application_id)
        JOIN occupation_groups USING (application_id)
    ) ON COLUMNS(* EXCLUDE (application_id)) INTO NAME category VALUE level
)
JOIN snapshot_panel USING (application_id)

-- The static numbers of the action-date split in long form, standardised over its training spells.
-- uses: action_date_split, demographic_numbers
SELECT application_id, feature,
    if(count(DISTINCT training) OVER w > 1, (raw - avg(training) OVER w) / stddev_pop(training) OVER w, 0) AS value
FROM (
    SELECT *, if(side = 'train', raw, NULL) AS training
    FROM (
        UNPIVOT demographic_numbers
        ON age, time_since_exit, number_dependents, experience_intended_prof, experience_prev_prof
        INTO NAME feature VALUE raw
    )
    JOIN action_date_split USING (application_id)
)
WINDOW w AS (PARTITION BY feature)

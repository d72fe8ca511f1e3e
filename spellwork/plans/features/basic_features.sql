-- uses: action_date_split, scaled_spell_numbers, demographic_recodes
SELECT application_id, side,
    max(value) FILTER (feature = 'age') AS age,
    max(value) FILTER (feature = 'time_since_exit') AS time_since_exit,
    max(value) FILTER (feature = 'number_dependents') AS number_dependents,
    is_re_registration, soc_ben, nationality, education, is_disabled
FROM action_date_split
JOIN scaled_spell_numbers USING (application_id)
JOIN demographic_recodes USING (application_id)
GROUP BY ALL

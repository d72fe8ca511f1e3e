-- uses: spell_registrations, registration_numbers
SELECT application_id, ute_idade::DOUBLE AS age,
    coalesce(floor((epoch(app_start_date) - epoch(last_exit)) / 86400), 500) AS time_since_exit,
    coalesce(dependants, 0) AS number_dependents,
    coalesce(intended, 0) AS experience_intended_prof,
    coalesce(former, 0) AS experience_prev_prof,
    CASE WHEN ute_idade < 30 THEN 'age<30' WHEN ute_idade < 50 THEN '30<age<50' ELSE 'age>50' END AS age_category,
    CASE WHEN dependants IS NULL THEN 'Unknown' WHEN dependants IN (0, 1, 2, 3) THEN dependants::INT::VARCHAR
        ELSE '4+' END AS dependents_bucket,
    CASE WHEN intended IS NULL THEN 'Unknown' WHEN intended = 0 THEN '0' WHEN intended < 24 THEN '<2yr'
        WHEN intended < 60 THEN '<5yr' WHEN intended < 120 THEN '<10yr' WHEN intended < 240 THEN '<20yr'
        ELSE '20+yr' END AS exp_intended_prof_buckets,
    CASE WHEN former IS NULL THEN 'Unknown' WHEN former = 0 THEN '0' WHEN former < 24 THEN '<2yr'
        WHEN former < 60 THEN '<5yr' WHEN former < 120 THEN '<10yr' WHEN former < 240 THEN '<20yr'
        ELSE '20+yr' END AS exp_previous_prof_buckets
FROM spell_registrations
JOIN registration_numbers USING (table_index)

-- uses: action_date_split, demographic_numbers, system_load_feature, prior_spell_counts, clean_spells
WITH names AS (
    SELECT unnest(['age', 'time_since_exit', 'number_dependents', 'experience_intended_prof', 'experience_prev_prof',
        'age2', 'prev_apps_within_limit', 'total_apps_in_month', 'total_apps_prev_month']) AS feature
), per_spell AS (
    SELECT side, age, time_since_exit, number_dependents, experience_intended_prof, experience_prev_prof,
        age * age AS age2
    FROM action_date_split JOIN demographic_numbers USING (application_id)
), per_snapshot AS (
    SELECT side, prev_apps_within_limit, total_apps_in_month,
        (SELECT count(*) FROM clean_spells s WHERE last_day(s.app_start_date) = last_day(ref_date - INTERVAL 1 MONTH))
            AS total_apps_prev_month
    FROM system_load_feature JOIN prior_spell_counts USING (application_id)
), numbers AS (
    FROM (UNPIVOT per_spell ON COLUMNS(* EXCLUDE side) INTO NAME feature VALUE raw)
    UNION ALL
    FROM (UNPIVOT per_snapshot ON COLUMNS(* EXCLUDE side) INTO NAME feature VALUE raw)
), sides AS (
    SELECT feature, side, count(*) AS n, avg(raw) AS mean, if(min(raw) < max(raw), stddev_pop(raw), 0) AS std
    FROM numbers
    GROUP BY feature, side
), shifts AS (
    SELECT feature, coalesce(a.n, 0) AS n_train, coalesce(b.n, 0) AS n_test,
        a.mean AS train_mean, a.std AS train_std, b.mean AS test_mean, b.std AS test_std,
        abs(if(b.std > 0, (raw - b.mean) / b.std, 0 * raw) - if(a.std > 0, (raw - a.mean) / a.std, 0)) AS shift
    FROM names
    LEFT JOIN (FROM sides WHERE side = 'train') a USING (feature)
    LEFT JOIN (FROM sides WHERE side = 'test') b USING (feature)
    LEFT JOIN (FROM numbers WHERE side = 'test') USING (feature)
)
SELECT * EXCLUDE (shift), avg(shift) AS mean_shift, max(shift) AS max_shift FROM shifts GROUP BY ALL

-- uses: registration_numbers
SELECT count(*) AS n_pairs,
    if(count(DISTINCT dependants) > 1, regr_slope(children, dependants), NULL) AS slope,
    if(count(DISTINCT dependants) > 1, regr_intercept(children, dependants), NULL) AS intercept
FROM application
JOIN registration_numbers USING (table_index)
WHERE starts_with(dcategoria, 'DES') AND dependants IS NOT NULL AND children IS NOT NULL

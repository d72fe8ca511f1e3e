-- uses: spell_outcomes
WITH labelled AS (
    SELECT application_id, label_rule,
        early_exit_date >= DATE '2015-05-01'
            AND (label_rule = 'as_of' OR epoch(DATE '2015-05-01') - epoch(app_start_date) >= 12 * 2629746)
                AS ltu_earlier,
        early_exit_date >= DATE '2016-05-01'
            AND (label_rule = 'as_of' OR epoch(DATE '2016-05-01') - epoch(app_start_date) >= 12 * 2629746) AS ltu_later
    FROM (SELECT *, unnest(['as_of', 'matured']) AS label_rule FROM spell_outcomes)
    WHERE app_start_date >= DATE '2010-05-01' AND app_start_date < DATE '2015-05-01'
)
SELECT label_rule, ltu_earlier, ltu_later, count(application_id) AS spells
FROM (
    SELECT range >= 2 AS ltu_earlier, range IN (1, 3) AS ltu_later, unnest(['as_of', 'matured']) AS label_rule
    FROM range(4)
)
LEFT JOIN labelled USING (label_rule, ltu_earlier, ltu_later)
GROUP BY ALL

-- The snapshot panel of every action date and training length in use.
-- uses: spell_outcomes
WITH sides AS (
    SELECT *,
        if(exit_date >= action_date AND epoch(action_date) - epoch(app_start_date) < 12 * 2629746, 'test', 'train')
            AS side,
        least(exit_date, action_date) AS last_active
    FROM spell_outcomes
    JOIN (
        SELECT action_date, unnest([730, 1460]) AS train_days
        FROM unnest([
            '2014-08-30', '2014-12-30', '2015-04-30', '2015-08-30', '2015-12-30', '2016-01-30', '2016-04-30'
        ]::DATE[]) dates (action_date)
    ) ON app_start_date >= action_date - train_days AND app_start_date < action_date
)
SELECT action_date, train_days, application_id, (last_active - to_months(back::INT))::DATE AS ref_date, side,
    app_start_date, early_exit_date >= action_date + if(side = 'test', 365, 0) AS ltu
FROM (SELECT *, unnest(range(if(side = 'test', 1, train_days // 28 + 2))) AS back FROM sides)
WHERE ref_date >= app_start_date

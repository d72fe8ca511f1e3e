-- uses: action_date_panels
SELECT action_date, train_days,
    count(*) FILTER (side = 'train') AS train_total, avg(ltu::INT) FILTER (side = 'train') AS train_proportion_ltu,
    count(*) FILTER (side = 'test') AS test_total, avg(ltu::INT) FILTER (side = 'test') AS test_proportion_ltu
FROM (
    SELECT action_date, unnest([730, 1460]) AS train_days
    FROM unnest([
        '2014-08-30', '2014-12-30', '2015-04-30', '2015-08-30', '2015-12-30', '2016-04-30'
    ]::DATE[]) dates (action_date)
)
LEFT JOIN action_date_panels USING (action_date, train_days)
GROUP BY action_date, train_days

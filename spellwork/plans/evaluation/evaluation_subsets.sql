-- uses: scored_spells
WITH months AS (
    SELECT model_id, train_test_id, months_in_system,
        2 * sum(ltu::INT) * sum(count(*)) OVER run < 3 * sum(sum(ltu::INT)) OVER run * count(*) AS below_limit
    FROM scored_spells
    GROUP BY model_id, train_test_id, months_in_system
    WINDOW run AS (PARTITION BY model_id, train_test_id)
), ceilings AS (
    SELECT model_id, train_test_id,
        unnest(['month_thresh', 'month_thresh', 'month_thresh', 'ltu_prop_weight']) AS subset_type,
        unnest([4, 6, 12, 1.5]::DOUBLE[]) AS subset_cutoff,
        unnest([4, 6, 12, max(months_in_system) FILTER (below_limit)]) AS month_threshold
    FROM months
    GROUP BY model_id, train_test_id
)
SELECT c.*, count(ltu) AS subset_size, avg(ltu::INT) AS subset_ltu_prop
FROM ceilings c
LEFT JOIN scored_spells s
    ON s.model_id = c.model_id AND s.train_test_id = c.train_test_id AND months_in_system <= month_threshold
GROUP BY ALL

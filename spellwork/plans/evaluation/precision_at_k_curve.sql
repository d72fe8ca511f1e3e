-- uses: ranked_spells
SELECT *, avg(precision_at_k) OVER model AS mean_precision, avg(base_rate) OVER model AS mean_base_rate
FROM (
    SELECT model_id, train_test_id, k_value, avg(ltu::INT) FILTER (list_rank <= k_value) AS precision_at_k,
        avg(ltu::INT) AS base_rate, avg((list_rank <= k_value)::INT) AS population_share
    FROM (SELECT *, unnest(range(50, 1001, 50))::INT AS k_value FROM ranked_spells)
    GROUP BY ALL
)
WINDOW model AS (PARTITION BY model_id, k_value)

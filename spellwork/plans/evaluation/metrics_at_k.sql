-- uses: ranked_spells
SELECT model_id, train_test_id, k_type, k_value,
    count(*) FILTER (flag) AS flagged,
    count(*) FILTER (flag AND ltu) AS tp, count(*) FILTER (flag AND NOT ltu) AS fp,
    count(*) FILTER (NOT flag AND ltu) AS fn, count(*) FILTER (NOT flag AND NOT ltu) AS tn,
    tp / nullif(tp + fp, 0) AS precision_at_k, tp / nullif(tp + fn, 0) AS recall_at_k, (tp + tn) / count(*) AS accuracy
FROM (
    SELECT *, list_rank <= if(k_type = 'number', k_value, (k_value * run_size + 99) // 100) AS flag
    FROM (
        SELECT *, unnest(['number', 'number', 'number', 'number', 'percent']) AS k_type,
            unnest([50, 100, 1000, 2000, 10]) AS k_value
        FROM ranked_spells
    )
)
GROUP BY model_id, train_test_id, k_type, k_value

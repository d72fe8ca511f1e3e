-- The rank-sum formula, with tied rows sharing their mean rank.
-- uses: ranked_spells
SELECT model_id, train_test_id, count(*) FILTER (ltu) AS positives, count(*) FILTER (NOT ltu) AS negatives,
    (sum(score_rank) FILTER (ltu) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
    (sum(flag_rank) FILTER (ltu) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc_top_100
FROM (
    SELECT *,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_rank,
        (rank() OVER by_flag + count(*) OVER by_flag) / 2 AS flag_rank
    FROM ranked_spells
    WINDOW by_score AS (PARTITION BY model_id, train_test_id ORDER BY prob),
        by_flag AS (PARTITION BY model_id, train_test_id ORDER BY list_rank <= 100)
)
GROUP BY model_id, train_test_id

-- uses: scored_spells
SELECT DISTINCT model_id, train_test_id, count(*) OVER at_or_above AS flagged, prob AS threshold,
    count(*) FILTER (ltu) OVER at_or_above / flagged AS precision_flagged,
    count(*) FILTER (ltu) OVER at_or_above / nullif(count(*) FILTER (ltu) OVER run, 0) AS recall_flagged,
    flagged / count(*) OVER run AS population_share
FROM scored_spells
WINDOW run AS (PARTITION BY model_id, train_test_id),
    at_or_above AS (PARTITION BY model_id, train_test_id ORDER BY prob DESC)

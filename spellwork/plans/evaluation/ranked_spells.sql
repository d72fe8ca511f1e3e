-- Scored spells with their rank in their run and its size.
-- uses: scored_spells
SELECT *,
    row_number() OVER (PARTITION BY model_id, train_test_id ORDER BY prob DESC, application_id) AS list_rank,
    count(*) OVER (PARTITION BY model_id, train_test_id) AS run_size
FROM scored_spells

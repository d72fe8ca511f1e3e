-- uses: spell_outcomes
SELECT DISTINCT model_id, train_test_id, application_id, ref_date, prob,
    floor((epoch(ref_date) - epoch(app_start_date)) / 2629746)::INT AS months_in_system,
    early_exit_date >= ref_date + 365 AS ltu
FROM model_scores
JOIN spell_outcomes USING (application_id)
WHERE NOT isnan(prob)

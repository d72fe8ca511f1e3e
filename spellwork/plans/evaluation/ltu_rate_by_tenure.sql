-- uses: scored_spells
SELECT model_id, train_test_id, months_in_system,
    count(*) AS spells, count(*) FILTER (ltu) AS ltu_spells, avg(ltu::INT) AS ltu_rate
FROM scored_spells
GROUP BY ALL

-- uses: scored_spells
SELECT DISTINCT model_id, train_test_id, risk_band, spells, mean_risk, ltu_rate,
    avg(abs(mean_risk - ltu_rate)) OVER run AS calibration_error,
    avg(pow(prob - ltu::INT, 2)) OVER run AS brier_score
FROM (
    SELECT *, count(*) OVER band AS spells, avg(prob) OVER band AS mean_risk, avg(ltu::INT) OVER band AS ltu_rate
    FROM (SELECT *, floor(least(greatest(prob * 10, 0), 9))::INT + 1 AS risk_band FROM scored_spells)
    WINDOW band AS (PARTITION BY model_id, train_test_id, risk_band)
)
WINDOW run AS (PARTITION BY model_id, train_test_id)

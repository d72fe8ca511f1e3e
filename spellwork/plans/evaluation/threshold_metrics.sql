-- uses: scored_spells
SELECT model_id, train_test_id,
    count(*) FILTER (prob >= 0.5 AND ltu) AS tp, count(*) FILTER (prob >= 0.5 AND NOT ltu) AS fp,
    count(*) FILTER (prob < 0.5 AND ltu) AS fn, count(*) FILTER (prob < 0.5 AND NOT ltu) AS tn,
    (tp + tn) / count(*) AS accuracy,
    tp / nullif(tp + fp, 0) AS precision_flagged,
    greatest(tp + fn, fp + tn) / count(*) AS baseline_accuracy
FROM scored_spells
GROUP BY model_id, train_test_id

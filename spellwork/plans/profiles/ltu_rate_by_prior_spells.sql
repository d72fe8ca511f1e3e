-- uses: model_dataset_export, prior_spell_counts
SELECT prev_apps_within_limit, count(*) AS spells, count(*) FILTER (ltu) AS ltu_spells, avg(ltu::INT) AS ltu_rate
FROM model_dataset_export
JOIN prior_spell_counts USING (application_id)
GROUP BY ALL

-- uses: experiment_results
SELECT model_id, feature_set, train_timedelta,
    max(value) FILTER (action_date = DATE '2015-10-30') AS precision_2015_10_30,
    max(value) FILTER (action_date = DATE '2016-01-30') AS precision_2016_01_30,
    max(value) FILTER (action_date = DATE '2016-04-30') AS precision_2016_04_30
FROM experiment_results
WHERE k_value = 50 AND subset_cutoff = 12 AND metric = 'precision'
    AND feature_set IS NOT NULL AND train_timedelta IS NOT NULL
GROUP BY ALL

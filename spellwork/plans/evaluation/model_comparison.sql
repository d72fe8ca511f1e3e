-- uses: experiment_results
SELECT *,
    row_number() OVER (ORDER BY round(precision_median, 9) DESC NULLS LAST, model_id, feature_set, train_timedelta)::INT
        AS list_rank
FROM (
    SELECT model_id, feature_set, train_timedelta, count(value) / 2 AS runs,
        median(value) FILTER (metric = 'precision') AS precision_median,
        stddev_samp(value) FILTER (metric = 'precision') AS precision_std,
        median(value) FILTER (metric = 'recall') AS recall_median,
        stddev_samp(value) FILTER (metric = 'recall') AS recall_std
    FROM experiment_results
    WHERE k_value = 50 AND subset_cutoff = 6 AND metric IN ('precision', 'recall') AND train_timedelta IS NOT NULL
        AND experiment IN ('quarterly_review.json', 'forest_sweep.json', 'quick_look.json')
    GROUP BY ALL
)

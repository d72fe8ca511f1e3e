-- uses: panel_categories, scaled_spell_numbers, system_load_feature, prior_spell_counts, snapshot_event_counts
WITH indicators AS (
    SELECT category, level
    FROM panel_categories
    GROUP BY category, level
    HAVING bool_or(side = 'train')
    QUALIFY level > min(level) OVER (PARTITION BY category) AND bool_or(side = 'test')
), entries AS (
    SELECT application_id, ref_date, feature, value FROM snapshot_panel JOIN scaled_spell_numbers USING (application_id)
    UNION ALL
    SELECT application_id, ref_date, 'total_apps_in_month', load_scaled FROM system_load_feature
    UNION ALL
    SELECT application_id, ref_date, 'prev_apps_within_limit',
        if(count(DISTINCT training) OVER () > 1,
            (prev_apps_within_limit - avg(training) OVER ()) / stddev_pop(training) OVER (), 0)
    FROM (
        SELECT *, if(side = 'train', prev_apps_within_limit, NULL) AS training
        FROM snapshot_panel JOIN prior_spell_counts USING (application_id)
    )
    UNION ALL
    SELECT * FROM (UNPIVOT snapshot_event_counts ON COLUMNS(* EXCLUDE (application_id, ref_date)))
    UNION ALL
    SELECT application_id, ref_date, category || '_' || level, 1
    FROM panel_categories JOIN indicators USING (category, level)
)
SELECT application_id, ref_date, feature, side, ltu, value
FROM entries JOIN snapshot_panel USING (application_id, ref_date)

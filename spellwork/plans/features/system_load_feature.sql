-- uses: snapshot_panel, clean_spells
WITH loads AS (
    SELECT application_id, ref_date, side,
        (SELECT count(*) FROM clean_spells s WHERE last_day(s.app_start_date) = last_day(ref_date))
            AS total_apps_in_month
    FROM snapshot_panel
)
SELECT * EXCLUDE (training),
    if(count(DISTINCT training) OVER () > 1,
        (total_apps_in_month - avg(training) OVER ()) / stddev_pop(training) OVER (), 0) AS load_scaled
FROM (SELECT *, if(side = 'train', total_apps_in_month, NULL) AS training FROM loads)

-- uses: clean_spells
SELECT s.application_id, s.ute_id, count(*) AS spell_ordinal, count(*) - 1 AS prev_apps,
    count(*) FILTER (epoch(s.app_start_date) - epoch(p.app_start_date) < 730 * 86400) - 1 AS prev_apps_within_limit
FROM clean_spells s
JOIN clean_spells p ON p.ute_id = s.ute_id
    AND (p.app_start_date, p.application_id) <= (s.app_start_date, s.application_id)
GROUP BY s.application_id, s.ute_id

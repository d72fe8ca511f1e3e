-- uses: spell_exits
SELECT application_id,
    epoch(max(app_start_date) OVER ()) - epoch(app_start_date) >= 12 * 2629746 AS matured,
    matured AND (exit_date IS NULL OR length_months >= 12) AS ltu
FROM spell_exits

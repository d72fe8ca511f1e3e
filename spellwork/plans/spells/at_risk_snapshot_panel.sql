-- uses: snapshot_panel, spell_outcomes
SELECT p.*
FROM snapshot_panel p
JOIN spell_outcomes USING (application_id)
WHERE side = 'test' OR ref_date < exit_date AND epoch(ref_date) - epoch(p.app_start_date) < 12 * 2629746

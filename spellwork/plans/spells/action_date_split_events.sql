-- uses: clean_events, spell_outcomes
SELECT e.* EXCLUDE (app_start_date, days_since_start),
    if(exit_date >= DATE '2016-01-30' AND epoch(DATE '2016-01-30') - epoch(s.app_start_date) < 12 * 2629746,
        'test', 'train') AS side
FROM clean_events e
JOIN spell_outcomes s USING (application_id)
WHERE s.app_start_date >= DATE '2014-01-30' AND movement_event_date < DATE '2016-01-30'

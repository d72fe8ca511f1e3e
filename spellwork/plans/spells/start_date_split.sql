-- uses: clean_events, spell_outcomes
SELECT application_id,
    if(app_start_date < DATE '2014-01-30', 'train', 'test') AS side,
    early_exit_date >= if(side = 'train', DATE '2015-01-30', DATE '2017-06-02') AS ltu,
    (SELECT count(*) FROM clean_events e WHERE e.application_id = s.application_id) AS n_events
FROM spell_outcomes s
WHERE app_start_date >= DATE '2013-01-30' AND app_start_date < DATE '2015-01-30'

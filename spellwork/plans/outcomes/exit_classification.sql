-- uses: clean_events, clean_spells
WITH exits AS (
    SELECT *,
        CASE WHEN movement_type = 'interview' THEN 'through_centre' WHEN movement_subtype IN (
            'COLOCAÇÃO POR MEIOS PRÓPRIOS, POR CONTA DE OUTREM', 'COLOCAÇÃO POR MEIOS PRÓPRIOS, POR CONTA PRÓPRIA',
            'COLOCAÇÃO - CANDIDATURA EXTERNA', 'COLOCAÇÃO - CANDIDATURA INTERNA'
        ) THEN 'outside' END AS job_path
    FROM clean_events
    WHERE movement_type = 'cancellation' OR movement_type = 'interview' AND movement_result = 'ADMITIDO / COLOCADO'
), followers AS (
    SELECT application_id,
        lead(app_start_date::DATE) OVER (PARTITION BY ute_id ORDER BY app_start_date::DATE, application_id)
            AS next_start_date
    FROM clean_spells
)
SELECT movement_type, movement_index, application_id, movement_event_date,
    if(job_path IS NULL, 'non_job_cancel', 'found_job') AS exit_reason, job_path,
    row_number() OVER (PARTITION BY application_id ORDER BY movement_event_date, movement_type, movement_index)
        AS exit_no,
    days_since_start, next_start_date, (next_start_date - movement_event_date)::INT AS days_until_next
FROM exits
JOIN followers USING (application_id)

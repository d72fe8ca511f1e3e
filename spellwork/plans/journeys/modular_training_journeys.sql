-- uses: clean_events
SELECT *
FROM clean_events
QUALIFY bool_or(movement_type = 'intervention' AND contains(movement_subtype, 'MODULAR'))
    OVER (PARTITION BY application_id)

-- Spells with their exit, and with that exit again if it came within twelve months. Either is infinite without one.
-- uses: spell_exits
SELECT application_id, ute_id, app_start_date,
    coalesce(exit_date, DATE 'infinity') AS exit_date,
    if(exit_date IS NOT NULL AND length_months < 12, exit_date, DATE 'infinity') AS early_exit_date
FROM spell_exits

-- uses: spell_registrations
SELECT application_id, ute_id, app_start_date, dcategoria FROM spell_registrations

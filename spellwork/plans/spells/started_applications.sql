-- All registrations, with their start where it is readable.
SELECT *, table_index AS application_id,
    CASE WHEN regexp_full_match(candidatura_data, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND left(candidatura_data, 4) BETWEEN '1678' AND '2261' THEN try_cast(candidatura_data AS TIMESTAMP) END
        AS app_start_date
FROM application

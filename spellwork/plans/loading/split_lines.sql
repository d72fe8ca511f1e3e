-- Repaired lines with their fields, which are null if a quote is out of place.
-- uses: export_files_repair
SELECT *,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    ) END AS fields
FROM export_files_repair

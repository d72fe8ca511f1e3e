-- The lines of the selected sources as text, each with its file's header.
SELECT *,
    min(line_no) FILTER (contains(text, ',')) OVER (PARTITION BY file_name) AS header_no,
    arg_min(text, line_no) FILTER (contains(text, ',')) OVER (PARTITION BY file_name) AS header
FROM (
    SELECT file_name, line_no, split_part(file_name, '-', 1) AS source,
        regexp_replace(coalesce(array_to_string(
            list_transform(regexp_extract_all(hex(line_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
        ), ''), '\r$', '') AS text
    FROM export_line
)
WHERE source IN (
    'application', 'cancellation', 'category_change', 'convocation', 'intervention', 'interview',
    'intervention_referrals'
)

-- uses: decoded_lines, split_lines
WITH headers AS (
    SELECT source, string_split(regexp_replace(
        replace(lower(regexp_replace(arg_min(header, file_name), '^Unnamed: 0,', '')), '?', ''), '[. -]', '_', 'g'
    ), ',') AS names
    FROM decoded_lines
    WHERE header IS NOT NULL
    GROUP BY source
), cells AS (
    SELECT c.source, column_no, column_name, fields[column_no] AS value, line_no IS NOT NULL AS present
    FROM (
        SELECT source, len(names) AS n, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
        FROM headers
    ) c
    LEFT JOIN split_lines l ON l.source = c.source AND len(fields) = n
)
SELECT source, column_no::INT AS column_no, column_name,
    count(value) AS n_values,
    count(*) FILTER (regexp_full_match(value, '-?\d+')) AS n_integer,
    count(*) FILTER (regexp_full_match(value, '-?\d+(\.\d+)?')) AS n_number,
    count(CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND left(value, 4) BETWEEN '1678' AND '2261' THEN try_cast(value AS TIMESTAMP) END) AS n_time,
    CASE n_values WHEN 0 THEN 'text' WHEN n_integer THEN 'integer' WHEN n_number THEN 'number' WHEN n_time THEN 'time'
        ELSE 'text' END AS inferred_type,
    coalesce(max(length(value)), 0)::INT AS max_width,
    bool_or(present AND value IS NULL) AS has_nulls
FROM cells
GROUP BY source, column_no, column_name

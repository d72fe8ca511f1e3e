-- uses: decoded_lines
SELECT file_name, line_no, source,
    if(starts_with(header, 'Unnamed: 0,'), regexp_replace(text, '^[^,]*,', ''), text) AS line_text
FROM decoded_lines
WHERE line_no > header_no AND text <> ''

-- uses: register_rows
SELECT movement_type, movement_index, period // 100 AS report_year, period % 100 AS report_month,
    12 * report_year + report_month AS month_index, coalesce(date_text, '') = '' AS date_missing,
    if(date_missing, make_date(report_year, report_month, 15), event_time::DATE) AS event_date
FROM (
    SELECT *, if(anomes // 100 BETWEEN 1678 AND 2261 AND anomes % 100 BETWEEN 1 AND 12, anomes, NULL) AS period
    FROM register_rows
)

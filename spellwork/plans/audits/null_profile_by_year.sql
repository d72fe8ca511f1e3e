SELECT column_name, report_year, n_nulls, 100 * n_nulls / (SELECT count(*) FROM application) AS percent_of_all
FROM (
    UNPIVOT (
        SELECT report_year, count(*) - count(COLUMNS(* EXCLUDE (report_year)))
        FROM (SELECT *, unnest([(anomes // 100)::VARCHAR, 'total']) AS report_year FROM application)
        GROUP BY report_year
    ) ON COLUMNS(* EXCLUDE (report_year)) INTO NAME column_name VALUE n_nulls
)

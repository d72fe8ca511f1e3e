-- uses: register_rows
SELECT *, n_records / sum(n_records) OVER by_source AS lag_share,
    sum(if(lag_months = 0, 0, n_records)) OVER by_source / sum(n_records) OVER by_source AS mismatch_rate
FROM (
    SELECT movement_type AS source,
        CASE WHEN regexp_matches(date_text, '^\d{4}-(0[1-9]|1[0-2])') AND left(date_text, 4) BETWEEN '1678' AND '2261'
            AND anomes // 100 BETWEEN 1678 AND 2261 AND anomes % 100 BETWEEN 1 AND 12
        THEN 12 * (anomes // 100 - date_text[1:4]::INT) + anomes % 100 - date_text[6:7]::INT END AS lag_months,
        count(*) AS n_records
    FROM register_rows
    WHERE movement_type <> 'category_change'
    GROUP BY ALL
)
WINDOW by_source AS (PARTITION BY source)

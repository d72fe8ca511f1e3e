-- uses: spell_exits
SELECT *, spells / sum(spells) OVER (PARTITION BY start_year) AS year_share
FROM (
    SELECT year(app_start_date)::INT AS start_year,
        if(length_months > 14, 15, trunc(length_months))::INT AS length_bucket,
        count(*) AS spells
    FROM spell_exits
    WHERE app_start_date <= TIMESTAMP '2016-04-30'
    GROUP BY ALL
)

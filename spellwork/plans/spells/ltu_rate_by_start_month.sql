-- uses: spell_outcomes
SELECT year(app_start_date)::INT AS start_year, month(app_start_date)::INT AS start_month,
    count(*) AS spells,
    count(*) FILTER (early_exit_date >= DATE '2017-06-02') AS ltu_spells,
    ltu_spells / spells AS ltu_rate
FROM spell_outcomes
GROUP BY start_year, start_month

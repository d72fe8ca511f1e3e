-- uses: spell_registrations
SELECT year(app_start_date)::INT AS start_year, month(app_start_date)::INT AS start_month, count(*) AS spells,
    count(*) FILTER (anomes > 100 * year(app_start_date) + month(app_start_date)) AS late_spells
FROM spell_registrations
GROUP BY ALL

-- uses: clean_spells, occupation_groups
SELECT *, spells / sum(spells) OVER (PARTITION BY start_year) AS year_share
FROM (
    SELECT year(app_start_date)::INT AS start_year, intended_prof, count(*) AS spells
    FROM clean_spells
    JOIN occupation_groups USING (application_id)
    GROUP BY ALL
)

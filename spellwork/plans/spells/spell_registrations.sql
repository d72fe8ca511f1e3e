-- Clean spells with all columns of their registration.
-- uses: started_applications
SELECT *
FROM started_applications
WHERE app_start_date BETWEEN TIMESTAMP '1980-01-01' AND TIMESTAMP '2016-12-30'
    AND dcategoria NOT IN ('EMPREGADO', 'EMPREGADO A TEMPO PARCIAL')

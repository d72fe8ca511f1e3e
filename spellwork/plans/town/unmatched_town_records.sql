-- uses: town_rows
SELECT id, sheet, ultima_data, valor, observacoes, if(resident IS NULL, 'unusable_id', 'unknown_resident') AS problem
FROM town_rows
WHERE sheet IS NOT NULL AND NOT EXISTS (SELECT 1 FROM municipe WHERE municipe.id = resident)

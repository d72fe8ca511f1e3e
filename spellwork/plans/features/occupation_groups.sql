-- uses: spell_registrations
WITH digits (digit, occupation, area) AS (
    VALUES ('0', 'Military', 'general'),
        ('1', 'Management', 'Education'),
        ('2', 'Higher level professionals', 'ArtsAndHumanities'),
        ('3', 'Lower level professionals', 'SocialScienceTradeAndLaw'),
        ('4', 'Office jobs', 'STEM'),
        ('5', 'Sales', 'EngineeringAndConstruction'),
        ('6', 'Fishing and farming', 'Agriculture'),
        ('7', 'Craft and trade', 'HealthAndSocialProtection'),
        ('8', 'Factory work', 'Service'),
        ('9', 'Elementary', 'Unknown')
)
SELECT application_id,
    coalesce(old_intended.occupation, new_intended.occupation, 'Unknown') AS intended_prof,
    coalesce(old_former.occupation, new_former.occupation, 'Unknown') AS previous_prof,
    coalesce(training.area, 'Unknown') AS training_area
FROM spell_registrations
LEFT JOIN digits old_intended ON old_intended.digit = left(cnp_pretendida, 1)
LEFT JOIN digits new_intended ON new_intended.digit = left(cpp_pretendida, 1)
LEFT JOIN digits old_former ON old_former.digit = left(cnp_anterior, 1)
LEFT JOIN digits new_former ON new_former.digit = left(cpp_anterior, 1)
LEFT JOIN digits training ON training.digit = left(carea_formacao_tabela_em_activo, 1)

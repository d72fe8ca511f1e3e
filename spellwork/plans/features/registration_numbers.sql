-- The numbers and the date that each registration holds as text, null where they are unusable.
SELECT table_index,
    CASE WHEN regexp_full_match(last_exit, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND left(last_exit, 4) BETWEEN '1678' AND '2261' THEN try_cast(last_exit AS TIMESTAMP) END AS last_exit,
    if(regexp_full_match(dependants, '\d+(\.\d+)?'), try_cast(dependants AS DOUBLE), NULL) AS dependants,
    if(regexp_full_match(children, '\d+(\.\d+)?'), try_cast(children AS DOUBLE), NULL) AS children,
    if(regexp_full_match(intended, '\d+(\.\d+)?'), try_cast(intended AS DOUBLE), NULL) AS intended,
    if(regexp_full_match(former, '\d+(\.\d+)?'), try_cast(former AS DOUBLE), NULL) AS former
FROM (
    SELECT table_index, reinscricao_ult_saida_data AS last_exit,
        ute_nr_pessoas_cargo AS dependants, ute_nr_descendentes_cargo AS children,
        candidatura_prof_pret_tempo_pratica AS intended, sit_anterior_prof_tempo_pratica AS former
    FROM application
)

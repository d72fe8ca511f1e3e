-- The rows of both of the town's tables, with the resident's number and the time where these are usable.
SELECT *,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND left(date_text, 4) BETWEEN '1678' AND '2261' THEN try_cast(date_text AS TIMESTAMP) END AS dated
FROM (
    SELECT id AS resident, data_insercao AS date_text, idade, lower(sexo) AS sexo, observacoes FROM municipe
    UNION ALL BY NAME
    SELECT *, ultima_data AS date_text,
        try_cast(regexp_extract(trim(id, ' '), '^(\d{1,18})(\.0)?$', 1) AS BIGINT) AS resident
    FROM municipal_record
)

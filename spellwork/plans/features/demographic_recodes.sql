-- uses: spell_registrations
SELECT application_id, sexo AS gender, candidatura_rinsc AS is_re_registration, sub_rsi AS soc_ben,
    dfreguesia AS region,
    CASE WHEN month(app_start_date) IN (12, 1, 2) THEN 'Winter' WHEN month(app_start_date) <= 5 THEN 'Spring'
        WHEN month(app_start_date) <= 8 THEN 'Summer' ELSE 'Autumn' END AS season,
    if(cnacionalidade = 'PT', 'PT', 'OT') AS nationality,
    CASE WHEN chabilitacao_escolar = '12' THEN 'HS' WHEN chabilitacao_escolar = 'NS' THEN 'NR'
        WHEN chabilitacao_escolar IN ('SL', '04', '06') THEN 'U6' WHEN chabilitacao_escolar IN ('09', '11') THEN 'U11'
        ELSE 'MHS' END AS education,
    CASE ute_estado_civil WHEN 'S' THEN 'S' WHEN 'C' THEN 'M' ELSE 'O' END AS civil_status,
    if(contains(dcategoria, 'NOVO'), 'not_first_job', 'first_job') AS first_job,
    if(cdeficiencia = 0, 'N', 'S') AS is_disabled,
    if(darea_curso_tabela_em_activo IS NULL, 'N', 'S') AS has_course_area,
    if(darea_formacao_tabela_em_activo IS NULL, 'N', 'S') AS has_prof_area,
    if(candidatura_local_trabalho IS NULL, 'Unknown', CASE candidatura_local_trabalho
        WHEN 'C' THEN 'NearJobCenter' WHEN 'R' THEN 'GreaterLisbonArea' WHEN 'N' THEN 'Available' ELSE 'Error'
    END) AS preferred_location,
    CASE ute_plano_emprego WHEN 'S' THEN 'exists' WHEN 'N' THEN 'no plan' ELSE 'Error' END AS employment_plan,
    CASE ute_plano_emprego_anterior WHEN 'S' THEN 'exists' WHEN 'N' THEN 'no plan' ELSE 'Error' END
        AS prev_employment_plan,
    CASE WHEN candidatura_origem IS NULL THEN 'unknown' WHEN candidatura_origem IN ('SIGAE', 'LSE')
        THEN candidatura_origem
        ELSE 'Error' END AS app_origin,
    CASE dregime_contrato_pretendido WHEN 'COMPLETO' THEN 'Full-time' WHEN 'PARCIAL' THEN 'Part-time' ELSE 'Error' END
        AS intended_regime
FROM spell_registrations

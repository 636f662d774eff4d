SELECT
    id_paciente,
    e.dt_coleta,
    e.de_origem,
    e.de_exame,
    e.de_analito,
    trim(regexp_replace(lower(e.de_resultado), '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' ')
        AS de_resultado,
    e.de_unidade,
    e.cd_unidade,
    e.de_valor_referencia,
    p.ic_sexo,
    p.cd_pais,
    p.cd_uf,
    replace(p.cd_municipio, 'MMMM', 'HIDEN') AS cd_municipio,
    replace(p.cd_cepreduzido, 'CCCC', 'HIDEN') AS cd_cepreduzido,
    2024 - try_cast(trim(p.aa_nascimento, ' ') AS DOUBLE) AS vl_idade
FROM stage_records AS e
JOIN stage_records AS p USING (id_paciente)
WHERE e.table_name = 'exames'
    AND p.table_name = 'pacientes'
    AND '' NOT IN (e.dt_coleta, e.de_origem, e.de_exame)
    AND regexp_matches(e.de_resultado, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]')
    AND '' NOT IN (p.aa_nascimento, p.cd_pais, p.cd_municipio)

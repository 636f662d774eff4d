SELECT
    e.* EXCLUDE (dt_carga),
    p.* EXCLUDE (id_paciente, aa_nascimento, dt_carga) REPLACE (nullif(cd_uf, '') AS cd_uf),
    2024 - try_cast(trim(aa_nascimento, ' ') AS DOUBLE) AS vl_idade
FROM valid_exams AS e
JOIN valid_patients AS p USING (id_paciente)
WHERE NOT list_has_any([e.dt_carga, p.dt_carga], [DATE '2024-04-29', DATE '2024-08-19'])

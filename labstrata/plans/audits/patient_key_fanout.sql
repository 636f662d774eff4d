SELECT *, exam_rows * (patient_rows - 1) AS surplus_rows
FROM (
    SELECT
        id_paciente,
        count(*) AS patient_rows,
        count(DISTINCT [ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio, cd_cepreduzido]) AS versions,
        count(DISTINCT nullif(cd_uf, '')) AS states,
        (SELECT count(*) FROM valid_exams AS e WHERE e.id_paciente = p.id_paciente) AS exam_rows
    FROM pacientes AS p
    WHERE '' NOT IN (id_paciente, aa_nascimento, cd_pais, cd_municipio)
    GROUP BY id_paciente
    HAVING count(*) > 1
)

SELECT
    id_paciente,
    count(*) AS patient_rows,
    min(dt_carga) AS first_load,
    (SELECT count(*) FROM exames AS e WHERE e.id_paciente = p.id_paciente) AS failed_exam_rows
FROM valid_patients AS p
ANTI JOIN valid_exams USING (id_paciente)
GROUP BY id_paciente

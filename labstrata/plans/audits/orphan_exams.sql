SELECT
    id_paciente,
    CASE
        WHEN id_paciente IN (SELECT id_paciente FROM pacientes) THEN 'patient_rejected'
        WHEN lower(trim(id_paciente, ' ')) IN (SELECT lower(trim(id_paciente, ' ')) FROM valid_patients)
            THEN 'id_spelling'
        ELSE 'patient_unknown'
    END AS reason,
    count(*) AS exam_rows,
    min(dt_carga) AS first_load,
    max(dt_carga) AS last_load
FROM valid_exams
ANTI JOIN valid_patients USING (id_paciente)
GROUP BY id_paciente

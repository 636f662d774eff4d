SELECT
    e.id_paciente,
    dt_coleta,
    de_exame,
    de_analito,
    de_resultado,
    e.dt_carga AS exam_load,
    p.dt_carga AS patient_load,
    cd_uf
FROM valid_exams AS e
LEFT JOIN valid_patients AS p ON e.id_paciente = p.id_paciente AND abs(e.dt_carga - p.dt_carga) <= 14

SELECT e.*, p.dt_carga AS patient_load, p.ic_sexo, p.cd_pais, p.cd_uf
FROM valid_exams AS e
ASOF LEFT JOIN patient_per_load AS p ON e.id_paciente = p.id_paciente AND e.dt_carga >= p.dt_carga

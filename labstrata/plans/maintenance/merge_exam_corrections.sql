SELECT DISTINCT *
FROM valid_exams
QUALIFY dt_carga = max(dt_carga) OVER (PARTITION BY id_paciente, dt_coleta, de_origem, de_exame, de_analito)

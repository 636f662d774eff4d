SELECT * EXCLUDE (dt_carga), min(dt_carga) AS dt_carga FROM valid_exams GROUP BY ALL

SELECT * FROM patient_per_load QUALIFY dt_carga = max(dt_carga) OVER (PARTITION BY id_paciente)

WITH changes AS (
    SELECT *, [ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio, cd_cepreduzido] AS attributes
    FROM patient_per_load
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY id_paciente ORDER BY dt_carga)
)
SELECT
    id_paciente,
    row_number() OVER loads::INTEGER AS version_no,
    * EXCLUDE (id_paciente, dt_carga, attributes),
    dt_carga AS valid_from,
    lead(dt_carga) OVER loads AS valid_to
FROM changes
WINDOW loads AS (PARTITION BY id_paciente ORDER BY dt_carga)

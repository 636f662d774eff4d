SELECT DISTINCT
    * EXCLUDE (id_paciente, dt_carga),
    count(DISTINCT id_paciente) OVER (
        PARTITION BY ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio, cd_cepreduzido
    ) AS patients,
    count(DISTINCT id_paciente) OVER (PARTITION BY ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio)
        AS without_postcode,
    count(DISTINCT id_paciente) OVER (PARTITION BY ic_sexo, aa_nascimento, cd_pais, cd_uf) AS without_town
FROM valid_patients
QUALIFY patients < 5

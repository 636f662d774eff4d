WITH reasons AS (
    SELECT 'pacientes' AS table_name, dt_carga, concat_ws(
        ',',
        if(id_paciente <> '', NULL, 'id_paciente'),
        if(aa_nascimento <> '', NULL, 'aa_nascimento'),
        if(cd_pais <> '', NULL, 'cd_pais'),
        if(cd_municipio <> '', NULL, 'cd_municipio')
    ) AS missing_fields
    FROM pacientes
    UNION ALL
    SELECT 'exames', dt_carga, concat_ws(
        ',',
        if(id_paciente <> '', NULL, 'id_paciente'),
        if(dt_coleta <> '', NULL, 'dt_coleta'),
        if(de_origem <> '', NULL, 'de_origem'),
        if(de_exame <> '', NULL, 'de_exame'),
        if(de_resultado <> '', NULL, 'de_resultado')
    )
    FROM cleaned_exams
)
SELECT
    table_name,
    missing_fields,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share,
    min(dt_carga) AS first_load,
    max(dt_carga) AS last_load
FROM reasons
GROUP BY table_name, missing_fields
QUALIFY missing_fields <> ''

WITH origins AS (
    SELECT id_paciente, dt_coleta, de_origem AS origin
    FROM valid_exams
    GROUP BY id_paciente, dt_coleta, de_origem
    QUALIFY 10 * count(*) >= 9 * sum(count(*)) OVER (PARTITION BY id_paciente, dt_coleta)
),
exam_names AS (
    SELECT de_analito, de_exame AS exam_name
    FROM valid_exams
    WHERE de_analito <> ''
    GROUP BY de_analito, de_exame
    QUALIFY 10 * count(*) >= 9 * sum(count(*)) OVER (PARTITION BY de_analito)
),
completed AS (
    SELECT
        rejected.*,
        coalesce(nullif(de_origem, ''), origin) AS new_origin,
        coalesce(nullif(de_exame, ''), exam_name) AS new_name,
        coalesce('' NOT IN (rejected.id_paciente, rejected.dt_coleta, de_resultado, new_origin, new_name), false)
            AS repaired
    FROM (SELECT DISTINCT * EXCLUDE (valid) FROM checked_exams WHERE NOT valid) AS rejected
    LEFT JOIN origins USING (id_paciente, dt_coleta)
    LEFT JOIN exam_names USING (de_analito)
)
SELECT * EXCLUDE (new_origin, new_name) REPLACE (
    if(repaired, new_origin, de_origem) AS de_origem, if(repaired, new_name, de_exame) AS de_exame
)
FROM completed

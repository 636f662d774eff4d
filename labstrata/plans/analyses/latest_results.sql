SELECT
    id_paciente,
    de_analito,
    collected_on,
    de_resultado,
    de_unidade,
    min(collected_on) OVER series AS first_collected_on,
    count(*) OVER series AS result_count
FROM dated_exams
WHERE de_analito IS NOT NULL
WINDOW series AS (PARTITION BY id_paciente, de_analito)
QUALIFY row_number() OVER (
    series ORDER BY collected_on DESC, dt_carga DESC, de_resultado DESC, de_unidade DESC NULLS LAST
) = 1

SELECT
    de_origem,
    date_trunc('week', collected_on)::DATE AS week_start,
    count(*) AS results,
    count(DISTINCT id_paciente) AS patients
FROM dated_exams
WHERE dt_carga - collected_on BETWEEN 0 AND 28
GROUP BY ALL

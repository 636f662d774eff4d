SELECT
    floor((collected_on - onset) / 7)::INTEGER AS week_offset,
    count(DISTINCT id_paciente) AS tested,
    count(DISTINCT id_paciente) FILTER (de_resultado = 'reagente') AS reactive,
    reactive / tested AS reactive_share
FROM dated_exams
LEFT JOIN onsets USING (id_paciente)
WHERE de_analito = 'COVID-19 IgG' AND de_resultado IN ('reagente', 'não reagente')
GROUP BY week_offset

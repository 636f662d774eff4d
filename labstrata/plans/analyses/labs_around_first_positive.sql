SELECT
    de_analito,
    de_unidade,
    floor((collected_on - onset) / 7)::INTEGER AS week_offset,
    count(*) AS value_count,
    count(DISTINCT id_paciente) AS patients,
    list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value
FROM measurements
JOIN onsets USING (id_paciente)
WHERE collected_on - onset BETWEEN -14 AND 27
GROUP BY de_analito, de_unidade, week_offset

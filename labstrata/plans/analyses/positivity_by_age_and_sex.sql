SELECT
    if(vl_idade >= 0 AND vl_idade < 120, floor(vl_idade / 10) * 10, NULL)::INTEGER AS age_band,
    if(ic_sexo IN ('F', 'M'), ic_sexo, NULL) AS ic_sexo,
    count(DISTINCT id_paciente) AS tested,
    count(DISTINCT id_paciente) FILTER (pairs.positive) AS positive,
    count(DISTINCT id_paciente) FILTER (pairs.positive) / count(DISTINCT id_paciente) AS positivity
FROM pairs
WHERE pairs.positive IS NOT NULL
GROUP BY ALL

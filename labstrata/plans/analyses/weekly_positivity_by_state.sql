SELECT
    cd_pais,
    cd_uf,
    date_trunc('week', collected_on)::DATE AS week_start,
    count(DISTINCT id_paciente) AS tested,
    count(DISTINCT id_paciente) FILTER (pairs.positive) AS positive,
    count(DISTINCT id_paciente) FILTER (pairs.positive) / count(DISTINCT id_paciente) AS positivity
FROM pairs
WHERE pairs.positive IS NOT NULL AND collected_on IS NOT NULL
GROUP BY ALL

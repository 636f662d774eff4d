SELECT
    de_analito,
    CASE grouping(cd_pais, cd_uf) WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'all' END AS area_level,
    cd_pais,
    cd_uf,
    count(*) AS record_count,
    count(DISTINCT id_paciente) AS patients
FROM pairs
WHERE worded AND de_analito IS NOT NULL
GROUP BY de_analito, ROLLUP (cd_pais, cd_uf)

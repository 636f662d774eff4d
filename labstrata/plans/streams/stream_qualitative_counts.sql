SELECT de_analito, count(*) AS record_count, max(dt_carga) AS last_load
FROM pairs
WHERE cd_uf = 'SP' AND worded AND de_analito IS NOT NULL
GROUP BY ALL

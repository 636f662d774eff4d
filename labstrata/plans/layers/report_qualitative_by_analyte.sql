SELECT de_analito, count(*) AS record_count, rank() OVER (ORDER BY count(*) DESC)::INTEGER AS count_rank
FROM pairs
WHERE cd_uf = 'SP' AND worded AND de_analito IS NOT NULL
GROUP BY de_analito

SELECT
    de_analito,
    row_number() OVER (PARTITION BY de_analito ORDER BY count(*) DESC, de_resultado)::INTEGER AS result_rank,
    de_resultado,
    count(*) AS record_count,
    count(*) / sum(count(*)) OVER (PARTITION BY de_analito) AS share
FROM parsed_exams
WHERE worded AND de_analito IS NOT NULL
GROUP BY de_analito, de_resultado
QUALIFY result_rank <= 3

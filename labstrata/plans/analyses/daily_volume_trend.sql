SELECT
    de_origem,
    collected_on,
    count(*) AS results,
    count(DISTINCT id_paciente) AS patients,
    sum(count(*)) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS results_avg_7d,
    sum(count(*)) OVER by_day::BIGINT AS results_to_date
FROM dated_exams
GROUP BY de_origem, collected_on
WINDOW by_day AS (PARTITION BY de_origem ORDER BY collected_on)

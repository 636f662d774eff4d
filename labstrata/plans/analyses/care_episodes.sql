WITH starts AS (
    SELECT id_paciente, collected_on AS first_day
    FROM (SELECT DISTINCT id_paciente, collected_on FROM dated_exams)
    QUALIFY (collected_on - lag(collected_on) OVER (PARTITION BY id_paciente ORDER BY collected_on) <= 14)
        IS NOT TRUE
)
SELECT
    e.id_paciente,
    row_number() OVER (PARTITION BY e.id_paciente ORDER BY first_day)::INTEGER AS episode_no,
    first_day,
    max(collected_on) AS last_day,
    count(DISTINCT collected_on) AS collection_days,
    count(*) AS results,
    count(DISTINCT de_origem) AS origins
FROM dated_exams AS e
ASOF JOIN starts ON e.id_paciente = starts.id_paciente AND collected_on >= first_day
GROUP BY e.id_paciente, first_day

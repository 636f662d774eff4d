WITH exam_orders AS (SELECT DISTINCT id_paciente, de_exame, collected_on FROM dated_exams)
SELECT
    de_exame,
    count(DISTINCT id_paciente) AS patients,
    count(*) AS orders,
    count(*) FILTER (early) AS early_repeats,
    count(*) FILTER (early) / count(*) AS early_repeat_share
FROM (
    SELECT
        *,
        EXISTS (
            SELECT 1
            FROM exam_orders AS earlier
            WHERE earlier.id_paciente = o.id_paciente
                AND earlier.de_exame = o.de_exame
                AND o.collected_on - earlier.collected_on IN (1, 2)
        ) AS early
    FROM exam_orders AS o
)
GROUP BY de_exame

WITH RECURSIVE
ordered AS (
    SELECT DISTINCT
        id_paciente, collected_on, de_exame, count(DISTINCT (id_paciente, collected_on)) OVER () AS total
    FROM dated_exams
),
contained (id_paciente, collected_on, exam_set, total) AS (
    SELECT DISTINCT id_paciente, collected_on, []::VARCHAR[], total FROM ordered
    UNION ALL
    SELECT id_paciente, collected_on, list_append(exam_set, de_exame), total
    FROM contained
    JOIN ordered USING (id_paciente, collected_on, total)
    WHERE de_exame > coalesce(exam_set[-1], '')
    QUALIFY 50 * count(*) OVER (PARTITION BY exam_set, de_exame) >= total
)
SELECT exam_set, len(exam_set)::INTEGER AS set_size, count(*) AS visits, count(*) / total AS support
FROM contained
WHERE len(exam_set) > 0
GROUP BY exam_set, total

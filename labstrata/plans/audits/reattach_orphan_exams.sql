WITH patient_ids AS (
    SELECT *, lower(trim(id_paciente, ' ')) AS form FROM (SELECT DISTINCT id_paciente FROM valid_patients)
    QUALIFY count(*) OVER (PARTITION BY form) = 1
)
SELECT p.id_paciente, e.id_paciente AS delivered_id, e.* EXCLUDE (id_paciente)
FROM valid_exams AS e
JOIN patient_ids AS p ON lower(trim(e.id_paciente, ' ')) = p.form
WHERE p.form <> '' AND e.id_paciente NOT IN (SELECT id_paciente FROM valid_patients)

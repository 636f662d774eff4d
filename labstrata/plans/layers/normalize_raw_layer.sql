WITH written AS (
    SELECT 'pacientes' AS table_name, 'hot' AS zone, * FROM valid_patients
    UNION ALL BY NAME
    SELECT DISTINCT 'pacientes' AS table_name, 'rejected' AS zone, * FROM checked_patients WHERE NOT valid
    UNION ALL BY NAME
    SELECT 'exames' AS table_name, 'hot' AS zone, * FROM valid_exams
    UNION ALL BY NAME
    SELECT DISTINCT 'exames' AS table_name, 'rejected' AS zone, * FROM checked_exams WHERE NOT valid
),
zones (table_name, zone) AS (
    VALUES ('pacientes', 'hot'), ('pacientes', 'rejected'), ('exames', 'hot'), ('exames', 'rejected')
)
SELECT
    table_name,
    zone,
    count(dt_carga) AS row_count,
    count(DISTINCT id_paciente) AS patient_ids,
    max(dt_carga) AS last_load
FROM zones
LEFT JOIN written USING (table_name, zone)
GROUP BY ALL

SELECT
    id_paciente,
    count(*) FILTER (NOT valid) AS rejected_rows,
    min(dt_carga) FILTER (NOT valid) AS first_rejected,
    min(dt_carga) FILTER (valid) AS first_valid,
    CASE
        WHEN first_valid IS NULL THEN 'open'
        WHEN first_valid > first_rejected THEN 'recovered'
        ELSE 'already_valid'
    END AS status,
    if(status = 'recovered', first_valid - first_rejected, NULL)::INTEGER AS days_to_recover
FROM checked_patients
WHERE id_paciente <> ''
GROUP BY id_paciente
HAVING rejected_rows > 0

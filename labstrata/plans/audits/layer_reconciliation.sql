WITH partnered AS (
    SELECT
        dt_carga,
        valid,
        (SELECT count(*) FROM valid_patients AS p WHERE valid AND p.id_paciente = e.id_paciente) AS partners,
        (
            SELECT count(*) FROM valid_patients AS p
            WHERE valid AND p.id_paciente = e.id_paciente AND cd_uf = 'SP'
        ) AS extract_partners
    FROM checked_exams AS e
)
SELECT
    dt_carga,
    count(*) AS raw_rows,
    count(*) FILTER (valid) AS hot_rows,
    count(*) FILTER (NOT valid) AS failed_rows,
    count(*) FILTER (partners > 0) AS matched_rows,
    count(*) FILTER (valid AND partners = 0) AS unmatched_rows,
    sum(partners)::BIGINT AS service_rows,
    sum(extract_partners)::BIGINT AS extract_rows
FROM partnered
GROUP BY ALL

WITH loads AS (
    SELECT
        'pacientes' AS table_name,
        dt_carga,
        count(*) AS row_count,
        count(*) FILTER (NOT valid) AS failed_rows
    FROM checked_patients
    GROUP BY dt_carga
    UNION ALL
    SELECT 'exames', dt_carga, count(*), count(*) FILTER (NOT valid) FROM checked_exams GROUP BY dt_carga
)
SELECT
    *,
    failed_rows / row_count AS fail_rate,
    sum(failed_rows) OVER earlier / sum(row_count) OVER earlier AS baseline_rate,
    coalesce(failed_rows * sum(row_count) OVER earlier > 2 * row_count * sum(failed_rows) OVER earlier, false)
        AS alert
FROM loads
WINDOW earlier AS (PARTITION BY table_name ORDER BY dt_carga ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)

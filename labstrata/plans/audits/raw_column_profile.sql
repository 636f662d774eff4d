WITH cells AS (
    SELECT 'pacientes' AS table_name, column_name, value
    FROM pacientes UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (dt_carga))))
    UNION ALL
    SELECT 'exames', column_name, value
    FROM exames UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (dt_carga))))
),
counted AS (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies FROM cells)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY copies DESC, value) AS top_value,
    max(copies) AS top_count
FROM counted
GROUP BY ALL

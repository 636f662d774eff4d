WITH units AS (
    SELECT
        de_analito,
        de_unidade,
        count(*) AS row_count,
        list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value
    FROM measurements
    WHERE '' NOT IN (de_analito, de_unidade)
    GROUP BY de_analito, de_unidade
)
SELECT
    *,
    first(de_unidade) OVER commonest AS main_unit,
    median_value / nullif(first(median_value) OVER commonest, 0) AS scale_ratio
FROM units
WINDOW commonest AS (PARTITION BY de_analito ORDER BY row_count DESC, de_unidade)
QUALIFY count(*) OVER (PARTITION BY de_analito) > 1

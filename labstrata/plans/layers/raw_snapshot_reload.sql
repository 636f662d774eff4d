WITH files AS (
    SELECT file_name, delivered_on, table_name, greatest(count(*) FILTER (filled) - 1, 0) AS records
    FROM routed_lines
    GROUP BY ALL
),
loads AS (
    SELECT table_name, delivered_on AS loaded_on, count(*) AS file_count, sum(records)::BIGINT AS row_count
    FROM files
    WHERE table_name IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT delivered_on AS run_date FROM files)
JOIN loads ON loaded_on <= run_date
QUALIFY loaded_on = max(loaded_on) OVER (PARTITION BY run_date, table_name)

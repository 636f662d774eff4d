WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, delivered_on, line_text) AS copy_no
    FROM stage_lines
),
files AS (
    SELECT
        file_name,
        delivered_on,
        count(*) AS size,
        lag(delivered_on) OVER deliveries AS previous_on,
        lag(count(*)) OVER deliveries AS previous_size
    FROM stage_lines
    GROUP BY file_name, delivered_on
    WINDOW deliveries AS (PARTITION BY file_name ORDER BY delivered_on)
),
shared AS (
    SELECT file_name, later.delivered_on, earlier.delivered_on AS previous_on, count(*) AS kept
    FROM copies AS later
    JOIN copies AS earlier USING (file_name, line_text, copy_no)
    GROUP BY ALL
)
SELECT
    file_name,
    delivered_on,
    previous_on,
    coalesce(kept, 0) AS kept_lines,
    size - kept_lines AS added_lines,
    previous_size - kept_lines AS removed_lines,
    added_lines + removed_lines = 0 AS unchanged
FROM files
LEFT JOIN shared USING (file_name, delivered_on, previous_on)
WHERE previous_on IS NOT NULL

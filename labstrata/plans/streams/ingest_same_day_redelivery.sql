SELECT
    file_name,
    table_name,
    count(*) AS deliveries,
    if(table_name IS NULL, 0, sum(greatest(filled_lines - 1, 0)))::BIGINT AS loaded_rows,
    arg_max(line_count, delivered_on) AS history_lines,
    arg_max(byte_count, delivered_on)::BIGINT AS history_bytes
FROM (
    SELECT
        file_name,
        table_name,
        delivered_on,
        count(*) FILTER (filled) AS filled_lines,
        count(*) AS line_count,
        sum(strlen(line_text) + 1) AS byte_count
    FROM routed_lines
    WHERE file_name NOT LIKE '%/%'
    GROUP BY ALL
)
GROUP BY file_name, table_name

SELECT
    file_name,
    delivered_on,
    CASE
        WHEN file_name LIKE '%/%' THEN 'subfolder'
        WHEN file_name NOT LIKE '%.csv' THEN 'not_csv'
        WHEN table_name IS NULL THEN 'unroutable'
        ELSE 'load'
    END AS action,
    table_name,
    if(file_name LIKE '%/%', NULL, strftime(delivered_on, 'history-%Y%m%d')) AS history_folder,
    greatest(count(*) FILTER (filled) - 1, 0) AS data_lines,
    sum(strlen(line_text) + 1)::BIGINT AS byte_count
FROM routed_lines
GROUP BY file_name, delivered_on, table_name

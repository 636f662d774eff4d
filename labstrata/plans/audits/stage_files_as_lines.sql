SELECT
    file_name,
    delivered_on,
    row_number() OVER (PARTITION BY file_name, delivered_on ORDER BY line_no) AS line_no,
    line_text
FROM stage_lines

SELECT
    file_name,
    delivered_on,
    line_no,
    CASE
        WHEN line_text = header THEN 'repeated_header'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
    END AS problem,
    len(names)::INTEGER AS expected_fields,
    len(fields)::INTEGER AS found_fields,
    line_text
FROM split_lines
JOIN headers USING (file_name, delivered_on)
WHERE NOT is_header AND file_name LIKE '%.csv' AND file_name NOT LIKE '%/%' AND problem IS NOT NULL

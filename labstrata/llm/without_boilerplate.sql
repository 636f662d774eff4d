WITH lines AS (
    SELECT *, regexp_replace(line, '^[ \t\r\f\v]+|[ \t\r\f\v]+$', '', 'g') AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
),
spread AS (
    SELECT trimmed, trimmed <> '' AND count(DISTINCT source) >= 10 AS is_boilerplate FROM lines GROUP BY trimmed
)
SELECT
    doc_id,
    count(line) AS n_lines,
    count(*) FILTER (is_boilerplate) AS n_removed,
    if(n_lines > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), ''), NULL) AS text
FROM documents LEFT JOIN (lines JOIN spread USING (trimmed)) USING (doc_id)
GROUP BY doc_id

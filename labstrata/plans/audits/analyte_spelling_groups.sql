WITH RECURSIVE
spellings AS (
    SELECT de_analito, count(*) AS row_count, lower(trim(de_analito, ' ')) AS form
    FROM exames
    WHERE de_analito <> ''
    GROUP BY de_analito
),
forms AS (SELECT DISTINCT form, length(form) AS size FROM spellings),
-- DuckDB's levenshtein counts bytes, so the edits are spelt out by code point.
links (form, other) AS (
    SELECT a.form, b.form
    FROM forms AS a
    JOIN forms AS b ON a.size BETWEEN b.size - 1 AND b.size + 1
    WHERE a.form = b.form OR least(a.size, b.size) >= 6 AND list_bool_or([
        left(a.form, i) = left(b.form, i)
        AND right(a.form, greatest(a.size, b.size) - i - 1) = right(b.form, greatest(a.size, b.size) - i - 1)
        FOR i IN range(greatest(a.size, b.size))
    ])
),
reachable (form, other) AS (
    SELECT form, other FROM links
    UNION
    SELECT reachable.form, links.other FROM reachable JOIN links ON reachable.other = links.form
)
SELECT
    own.de_analito,
    own.row_count,
    first(member.de_analito ORDER BY member.row_count DESC, member.de_analito) AS standard_name,
    count(*) AS group_size
FROM spellings AS own
JOIN reachable USING (form)
JOIN spellings AS member ON member.form = reachable.other
GROUP BY ALL

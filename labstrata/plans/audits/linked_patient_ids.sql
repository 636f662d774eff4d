WITH RECURSIVE
named_exams AS (SELECT * FROM valid_exams WHERE trim(id_paciente, ' ') <> ''),
ids AS (SELECT DISTINCT id_paciente AS id, lower(trim(id_paciente, ' ')) AS form FROM named_exams),
panels AS (
    SELECT
        id_paciente AS id,
        dt_coleta,
        de_exame,
        list_sort(list(DISTINCT [de_analito, de_resultado])) AS panel
    FROM named_exams
    WHERE de_analito IS NOT NULL
    GROUP BY ALL
    HAVING len(panel) >= 6
),
links (id, other) AS (
    SELECT a.id, b.id FROM ids AS a JOIN ids AS b USING (form)
    UNION
    SELECT a.id, b.id FROM panels AS a JOIN panels AS b USING (dt_coleta, de_exame, panel)
),
reachable (id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON reachable.other = links.id
)
SELECT id AS id_paciente, min(other) AS person_id, count(*) AS id_count
FROM reachable
GROUP BY id
HAVING count(*) > 1

WITH levels AS (
    SELECT id_paciente, de_analito, de_unidade, sum((value * 1e6)::BIGINT) / count(*) AS level
    FROM measurements
    GROUP BY ALL
)
SELECT
    a.de_analito AS analyte_a,
    a.de_unidade AS unit_a,
    b.de_analito AS analyte_b,
    b.de_unidade AS unit_b,
    count(*) AS patients,
    if(min(a.level) < max(a.level) AND min(b.level) < max(b.level), corr(a.level, b.level), NULL)
        AS correlation
FROM levels AS a
JOIN levels AS b USING (id_paciente)
WHERE [a.de_analito, a.de_unidade] < [b.de_analito, b.de_unidade]
GROUP BY ALL
HAVING count(*) >= 30

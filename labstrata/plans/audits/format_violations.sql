WITH cells AS (
    SELECT 'pacientes' AS table_name, column_name, value, dt_carga
    FROM pacientes UNPIVOT (
        value FOR column_name IN (id_paciente, ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_cepreduzido)
    )
    UNION ALL
    SELECT 'exames', column_name, value, dt_carga
    FROM exames UNPIVOT (value FOR column_name IN (id_paciente, dt_coleta))
)
SELECT table_name, column_name, value AS bad_value, count(*) AS row_count, min(dt_carga) AS first_load
FROM cells
WHERE value <> '' AND CASE column_name
    WHEN 'id_paciente' THEN value SIMILAR TO '[0-9a-f]{32}'
    WHEN 'ic_sexo' THEN value IN ('F', 'M')
    WHEN 'aa_nascimento' THEN value = 'AAAA' OR (value SIMILAR TO '\d{4}' AND value BETWEEN '1900' AND '2024')
    WHEN 'cd_cepreduzido' THEN value SIMILAR TO 'CCCC|\d{5}'
    WHEN 'dt_coleta' THEN value SIMILAR TO '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d'
        AND try_strptime(value, ['%d/%m/%Y', '%Y-%m-%d']) BETWEEN DATE '0001-01-01' AND dt_carga
    ELSE value SIMILAR TO '[A-Z]{2}'
END IS NOT TRUE
GROUP BY ALL

WITH schemas (table_name, expected) AS (
    VALUES
    ('pacientes', [
        'id_paciente', 'ic_sexo', 'aa_nascimento', 'cd_pais', 'cd_uf', 'cd_municipio', 'cd_cepreduzido'
    ]),
    ('exames', [
        'id_paciente', 'dt_coleta', 'de_origem', 'de_exame', 'de_analito', 'de_resultado', 'de_unidade',
        'de_valor_referencia'
    ])
),
files AS (
    SELECT DISTINCT file_name, delivered_on, table_name, expected, coalesce(names, []) AS found
    FROM routed_lines
    JOIN schemas USING (table_name)
    LEFT JOIN headers USING (file_name, delivered_on)
),
placed AS (
    SELECT *, [list_position(found, name) FOR name IN expected IF name IN found] AS places FROM files
)
SELECT
    file_name,
    delivered_on,
    table_name,
    coalesce(array_to_string([name FOR name IN expected IF name NOT IN found], ','), '') AS missing_columns,
    coalesce(array_to_string([name FOR name IN found IF name NOT IN expected], ','), '') AS extra_columns,
    places <> list_sort(places) AS reordered
FROM placed

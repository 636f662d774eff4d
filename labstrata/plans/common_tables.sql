WITH
cleaned_exams AS (
    SELECT
        * REPLACE (
            trim(
                regexp_replace(lower(nullif(de_resultado, '')), '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'),
                ' '
            ) AS de_resultado
        ),
        de_resultado AS raw_result
    FROM exames
),
checked_exams AS (
    SELECT
        * EXCLUDE (raw_result),
        coalesce('' NOT IN (id_paciente, dt_coleta, de_origem, de_exame, de_resultado), false) AS valid
    FROM cleaned_exams
),
checked_patients AS (
    SELECT
        * REPLACE (
            replace(cd_municipio, 'MMMM', 'HIDEN') AS cd_municipio,
            replace(cd_cepreduzido, 'CCCC', 'HIDEN') AS cd_cepreduzido
        ),
        coalesce('' NOT IN (id_paciente, aa_nascimento, cd_pais, cd_municipio), false) AS valid
    FROM pacientes
),
valid_exams AS (SELECT * EXCLUDE (valid) FROM checked_exams WHERE valid),
valid_patients AS (SELECT * EXCLUDE (valid) FROM checked_patients WHERE valid),
patient_per_load AS (
    SELECT * FROM valid_patients
    QUALIFY row_number() OVER (
        PARTITION BY id_paciente, dt_carga
        ORDER BY
            ic_sexo DESC NULLS LAST, aa_nascimento DESC, cd_pais DESC, cd_uf DESC NULLS LAST,
            cd_municipio DESC, cd_cepreduzido DESC NULLS LAST
    ) = 1
),
parsed_exams AS (
    SELECT
        *,
        CASE
            WHEN contains(dt_coleta, '0000') THEN NULL
            WHEN dt_coleta SIMILAR TO '\d\d/\d\d/\d{4}' THEN try_strptime(dt_coleta, '%d/%m/%Y')
            WHEN dt_coleta SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(dt_coleta, '%Y-%m-%d')
        END::DATE AS collected_on,
        CASE
            WHEN de_resultado SIMILAR TO '-?\d{1,9}([.,]\d{1,6})?' THEN replace(de_resultado, ',', '.')
        END::DOUBLE AS value,
        de_resultado SIMILAR TO '[a-záéíóúãõç +*~-]+' AS worded,
        CASE
            WHEN de_analito = 'COVID-19 PCR' AND de_resultado IN ('detectado', 'não detectado')
                THEN de_resultado = 'detectado'
        END AS positive
    FROM valid_exams
),
ranged_exams AS (
    SELECT
        * EXCLUDE (words, shape),
        CASE shape WHEN '0 a 0' THEN words[1] WHEN '> 0' THEN words[2] END::DOUBLE AS ref_low,
        CASE shape WHEN '0 a 0' THEN words[3] WHEN '< 0' THEN words[2] END::DOUBLE AS ref_high
    FROM (
        SELECT
            *,
            string_split(replace(de_valor_referencia, ',', '.'), ' ') AS words,
            regexp_replace(de_valor_referencia, '-?\d{1,9}([.,]\d{1,6})?', '0', 'g') AS shape
        FROM parsed_exams
    )
),
dated_exams AS (SELECT * FROM parsed_exams WHERE collected_on IS NOT NULL),
measurements AS (
    SELECT * REPLACE (coalesce(de_unidade, '') AS de_unidade)
    FROM parsed_exams
    WHERE value IS NOT NULL AND de_analito IS NOT NULL
),
test_days AS (
    SELECT id_paciente, collected_on, bool_or(positive) AS positive
    FROM dated_exams
    WHERE positive IS NOT NULL
    GROUP BY ALL
),
onsets AS (SELECT id_paciente, min(collected_on) AS onset FROM test_days WHERE positive GROUP BY ALL),
pairs AS (
    SELECT
        e.*,
        p.* EXCLUDE (id_paciente, dt_carga) REPLACE (nullif(cd_uf, '') AS cd_uf),
        2024 - try_cast(trim(aa_nascimento, ' ') AS DOUBLE) AS vl_idade
    FROM parsed_exams AS e
    JOIN valid_patients AS p USING (id_paciente)
),
service_rows AS (
    SELECT * EXCLUDE (dt_carga, collected_on, value, worded, positive, aa_nascimento) FROM pairs
),
routed_lines AS (
    SELECT
        *,
        CASE
            WHEN file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
                THEN nullif(lower(split_part(file_name[:-5], '_', 2)), '')
        END AS table_name,
        trim(line_text, ' ') <> '' AS filled
    FROM stage_lines
),
split_lines AS (
    SELECT
        *,
        [
            if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field)
            FOR field IN regexp_extract_all(content || '|', '("(?:\\"|[^"])*"|[^|]*)\|', 1)
        ] AS fields
    FROM (
        SELECT
            *,
            line_no = min(line_no) OVER (PARTITION BY file_name, delivered_on) AS is_header,
            if(is_header, regexp_replace(line_text, '^\x{feff}', ''), line_text) AS content
        FROM routed_lines
        WHERE filled
    )
),
headers AS (
    SELECT file_name, delivered_on, content AS header, [lower(field) FOR field IN fields] AS names
    FROM split_lines
    WHERE is_header
),
stage_records AS (
    SELECT
        file_name,
        delivered_on,
        table_name,
        nullif(fields[list_position(names, 'id_paciente')], '') AS id_paciente,
        nullif(fields[list_position(names, 'ic_sexo')], '') AS ic_sexo,
        nullif(fields[list_position(names, 'aa_nascimento')], '') AS aa_nascimento,
        nullif(fields[list_position(names, 'cd_pais')], '') AS cd_pais,
        nullif(fields[list_position(names, 'cd_uf')], '') AS cd_uf,
        nullif(fields[list_position(names, 'cd_municipio')], '') AS cd_municipio,
        nullif(fields[list_position(names, 'cd_cepreduzido')], '') AS cd_cepreduzido,
        nullif(fields[list_position(names, 'dt_coleta')], '') AS dt_coleta,
        nullif(fields[list_position(names, 'de_origem')], '') AS de_origem,
        nullif(fields[list_position(names, 'de_exame')], '') AS de_exame,
        nullif(fields[list_position(names, 'de_analito')], '') AS de_analito,
        nullif(fields[list_position(names, 'de_resultado')], '') AS de_resultado,
        nullif(fields[list_position(names, 'de_unidade')], '') AS de_unidade,
        nullif(fields[list_position(names, 'cd_unidade')], '') AS cd_unidade,
        nullif(fields[list_position(names, 'de_valor_referencia')], '') AS de_valor_referencia
    FROM split_lines
    JOIN headers USING (file_name, delivered_on)
    WHERE NOT is_header AND table_name IN ('pacientes', 'exames')
),
latest_records AS (
    SELECT * EXCLUDE (file_name, delivered_on)
    FROM stage_records
    NATURAL JOIN (SELECT file_name, max(delivered_on) AS delivered_on FROM stage_lines GROUP BY ALL)
)

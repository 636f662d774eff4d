WITH latest AS (
    SELECT *, if(aa_nascimento SIMILAR TO '\d{3}[\dx]', aa_nascimento[:3] || 'x', NULL) AS decade
    FROM patient_per_load
    QUALIFY dt_carga = max(dt_carga) OVER (PARTITION BY id_paciente)
),
by_postcode AS (
    SELECT *, (count(*) OVER alike < 5)::INTEGER AS step
    FROM latest
    WINDOW alike AS (PARTITION BY ic_sexo, cd_pais, aa_nascimento, cd_uf, cd_municipio, cd_cepreduzido)
),
by_town AS (
    SELECT * REPLACE (if(step = 1 AND count(*) OVER alike < 5, 2, step) AS step)
    FROM by_postcode
    WINDOW alike AS (PARTITION BY step, ic_sexo, cd_pais, aa_nascimento, cd_uf, cd_municipio)
),
by_year AS (
    SELECT * REPLACE (if(step = 2 AND count(*) OVER alike < 5, 3, step) AS step)
    FROM by_town
    WINDOW alike AS (PARTITION BY step, ic_sexo, cd_pais, aa_nascimento, cd_uf)
),
by_state AS (
    SELECT * REPLACE (if(step = 3 AND count(*) OVER alike < 5, 4, step) AS step)
    FROM by_year
    WINDOW alike AS (PARTITION BY step, ic_sexo, cd_pais, decade, cd_uf)
),
by_country AS (
    SELECT * REPLACE (if(step = 4 AND count(*) OVER alike < 5, 5, step) AS step)
    FROM by_state
    WINDOW alike AS (PARTITION BY step, ic_sexo, cd_pais, decade)
)
SELECT
    if(step < 5, ic_sexo, NULL) AS ic_sexo,
    CASE WHEN step < 3 THEN aa_nascimento WHEN step < 5 THEN decade END AS aa_nascimento,
    if(step < 5, cd_pais, NULL) AS cd_pais,
    if(step < 4, cd_uf, NULL) AS cd_uf,
    if(step < 2, cd_municipio, NULL) AS cd_municipio,
    if(step < 1, cd_cepreduzido, NULL) AS cd_cepreduzido,
    count(*) AS patients,
    ['nothing', 'postcode', 'town', 'exact_year', 'state', 'everything'][step + 1] AS withheld
FROM by_country
GROUP BY ALL
HAVING patients >= 5

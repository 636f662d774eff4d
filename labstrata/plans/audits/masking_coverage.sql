SELECT
    cd_pais,
    nullif(cd_uf, '') AS cd_uf,
    count(*) AS patient_rows,
    count(*) FILTER (cd_municipio LIKE '%HIDEN%') AS town_hidden,
    count(*) FILTER (cd_cepreduzido LIKE '%HIDEN%') AS postcode_hidden,
    count(*) FILTER (aa_nascimento = 'AAAA') AS year_hidden,
    count(*) FILTER (cd_municipio LIKE '%HIDEN%' OR cd_cepreduzido LIKE '%HIDEN%' OR aa_nascimento = 'AAAA')
        / count(*) AS any_hidden_share
FROM valid_patients
GROUP BY ALL

SELECT e.de_analito, count(*) AS record_count
FROM latest_records AS e
JOIN latest_records AS p USING (id_paciente)
WHERE e.table_name = 'exames'
    AND p.table_name = 'pacientes'
    AND '' NOT IN (e.dt_coleta, e.de_origem, e.de_exame, e.de_analito)
    AND '' NOT IN (p.aa_nascimento, p.cd_pais, p.cd_municipio)
    AND p.cd_uf = 'SP'
    AND regexp_replace(lower(e.de_resultado), '[\t-\r\x1c-\x1f\x{85}\p{Z}]', '', 'g')
        SIMILAR TO '[a-záéíóúãõç+*~-]+'
GROUP BY ALL

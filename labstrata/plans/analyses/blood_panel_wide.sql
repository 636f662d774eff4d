SELECT
    id_paciente,
    collected_on,
    avg(value) FILTER (de_analito = 'Hemoglobina') AS hemoglobina,
    avg(value) FILTER (de_analito = 'Hematócrito') AS hematocrito,
    avg(value) FILTER (de_analito = 'Eritrócitos') AS eritrocitos,
    avg(value) FILTER (de_analito = 'Leucócitos') AS leucocitos,
    avg(value) FILTER (de_analito = 'Neutrófilos') AS neutrofilos,
    avg(value) FILTER (de_analito = 'Linfócitos') AS linfocitos,
    avg(value) FILTER (de_analito = 'Eosinófilos') AS eosinofilos,
    avg(value) FILTER (de_analito = 'Plaquetas') AS plaquetas,
    count(*) AS result_count
FROM measurements
WHERE collected_on IS NOT NULL AND de_analito IN (
    'Hemoglobina', 'Hematócrito', 'Eritrócitos', 'Leucócitos', 'Neutrófilos', 'Linfócitos', 'Eosinófilos',
    'Plaquetas'
)
GROUP BY ALL

SELECT
    de_analito,
    de_unidade,
    count(*) AS value_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value::DECIMAL(17, 6)) AS mean_value,
    stddev_samp(value) AS sd_value,
    list(value ORDER BY value)[(count(*) + 3) // 4] AS p25,
    list(value ORDER BY value)[(count(*) + 1) // 2] AS p50,
    list(value ORDER BY value)[(3 * count(*) + 3) // 4] AS p75
FROM measurements
GROUP BY de_analito, de_unidade

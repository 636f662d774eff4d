WITH gridded AS (
    SELECT dt_carga, de_analito, de_unidade, floor(sign(value) * ln(1 + abs(value)) * 256) AS cell
    FROM measurements
),
loads AS (SELECT dt_carga, de_analito, de_unidade, count(*) AS value_count FROM gridded GROUP BY ALL),
compared AS (
    SELECT loads.*, cell, gridded.dt_carga < loads.dt_carga AS is_earlier
    FROM loads JOIN gridded USING (de_analito, de_unidade)
    WHERE gridded.dt_carga <= loads.dt_carga
),
edges AS (
    SELECT * EXCLUDE (sorted), [sorted[(len(sorted) * cut + 4) // 5] FOR cut IN [1, 2, 3, 4]] AS cuts
    FROM (
        SELECT
            dt_carga,
            de_analito,
            de_unidade,
            count(*) FILTER (is_earlier) AS earlier_count,
            list(cell ORDER BY cell) FILTER (is_earlier) AS sorted
        FROM compared
        GROUP BY ALL
    )
),
shares AS (
    SELECT
        dt_carga,
        de_analito,
        de_unidade,
        value_count,
        earlier_count,
        len([cut FOR cut IN cuts IF cut < cell]) + len([cut FOR cut IN cuts IF cut <= cell]) AS bin,
        greatest(count(*) FILTER (NOT is_earlier) / value_count, 0.005) AS found,
        greatest(count(*) FILTER (is_earlier) / nullif(earlier_count, 0), 0.005) AS usual
    FROM compared JOIN edges USING (dt_carga, de_analito, de_unidade)
    GROUP BY dt_carga, de_analito, de_unidade, value_count, earlier_count, bin
)
SELECT
    dt_carga,
    de_analito,
    de_unidade,
    value_count,
    earlier_count,
    if(earlier_count > 0, sum((found - usual) * ln(found / usual)), NULL) AS stability_index,
    least(value_count, earlier_count) >= 100
        AND stability_index > greatest(0.25, 26.1 * (1 / value_count + 1 / earlier_count)) AS alert
FROM shares
GROUP BY dt_carga, de_analito, de_unidade, value_count, earlier_count

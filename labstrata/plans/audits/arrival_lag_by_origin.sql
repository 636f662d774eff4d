WITH origins AS (
    SELECT
        de_origem,
        count(*) AS row_count,
        count(*) FILTER (lag IS NULL) AS undated_rows,
        count(*) FILTER (lag < 0) AS future_rows,
        count(*) FILTER (lag > 7) AS late_rows,
        list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (SELECT de_origem, (dt_carga - collected_on)::INTEGER AS lag FROM parsed_exams)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (lags),
    lags[(len(lags) + 1) // 2] AS median_lag,
    lags[(len(lags) * 95 + 99) // 100] AS p95_lag,
    lags[-1] AS max_lag
FROM origins

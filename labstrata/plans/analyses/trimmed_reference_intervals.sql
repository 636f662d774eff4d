WITH RECURSIVE trimmed (de_analito, de_unidade, value_count, kept, rounds) AS (
    SELECT de_analito, de_unidade, count(*), list(value ORDER BY value), 0
    FROM measurements
    GROUP BY de_analito, de_unidade
    HAVING count(*) >= 120
    UNION ALL
    SELECT de_analito, de_unidade, value_count, list(value ORDER BY value) FILTER (NOT outlier), rounds + 1
    FROM (
        SELECT
            *,
            abs(value - avg(value) OVER series) > 3 * stddev_samp(value) OVER series
                AND min(value) OVER series < max(value) OVER series AS outlier
        FROM (SELECT * EXCLUDE (kept), unnest(kept) AS value FROM trimmed)
        WINDOW series AS (PARTITION BY de_analito, de_unidade)
    )
    GROUP BY de_analito, de_unidade, value_count, rounds
    HAVING bool_or(outlier)
)
SELECT
    de_analito,
    de_unidade,
    value_count,
    len(kept) AS kept_count,
    rounds,
    kept[(len(kept) + 39) // 40] AS ref_low,
    kept[(39 * len(kept) + 39) // 40] AS ref_high
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY de_analito, de_unidade)

WITH infections AS (
    SELECT *, min(collected_on) FILTER (positive) OVER (PARTITION BY id_paciente) AS first_positive
    FROM test_days
),
clearances AS (
    SELECT
        *,
        min(collected_on) FILTER (NOT positive AND collected_on > first_positive)
            OVER (PARTITION BY id_paciente) AS first_negative
    FROM infections
    WHERE first_positive IS NOT NULL
)
SELECT
    id_paciente,
    first_positive,
    first_negative,
    first_negative IS NOT NULL AS cleared,
    (coalesce(first_negative, max(collected_on)) - first_positive)::INTEGER AS follow_up_days,
    count(*) FILTER (positive AND collected_on > first_negative) > 0 AS positive_again
FROM clearances
GROUP BY id_paciente, first_positive, first_negative

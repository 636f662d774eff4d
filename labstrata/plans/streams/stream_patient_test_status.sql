SELECT
    id_paciente,
    if(arg_max(positive, collected_on), 'positive', 'negative') AS status,
    max(collected_on) FILTER (positive IS DISTINCT FROM previous) AS status_since,
    max(collected_on) AS last_tested,
    count(*) AS test_days,
    count(*) FILTER (positive <> previous) AS status_changes
FROM (
    SELECT *, lag(positive) OVER (PARTITION BY id_paciente ORDER BY collected_on) AS previous FROM test_days
)
GROUP BY ALL

SELECT
    id_paciente,
    de_analito,
    de_unidade,
    collected_on,
    max(value) AS result_value,
    lag(collected_on) OVER series AS previous_on,
    lag(max(value)) OVER series AS previous_value
FROM measurements
WHERE collected_on IS NOT NULL AND value > 0
GROUP BY id_paciente, de_analito, de_unidade, collected_on
WINDOW series AS (PARTITION BY id_paciente, de_analito, de_unidade ORDER BY collected_on)
QUALIFY collected_on - previous_on <= 7
    AND (result_value >= 2 * previous_value OR result_value <= previous_value / 2)

WITH follow_ups AS (
    SELECT
        date_trunc('month', onset)::DATE AS onset_month,
        (coalesce(min(collected_on) FILTER (NOT positive), max(collected_on)) - onset)::INTEGER AS days,
        NOT bool_and(positive) AS has_cleared
    FROM test_days
    JOIN onsets USING (id_paciente)
    WHERE collected_on >= onset
    GROUP BY id_paciente, onset
),
steps AS (
    SELECT
        onset_month,
        step.days AS follow_up_days,
        count(*) FILTER (f.days = step.days AND has_cleared) AS cleared,
        count(*) FILTER (f.days = step.days AND NOT has_cleared) AS censored,
        count(*) FILTER (f.days >= step.days) AS at_risk
    FROM (SELECT DISTINCT onset_month, days FROM follow_ups) AS step
    JOIN follow_ups AS f USING (onset_month)
    GROUP BY ALL
)
SELECT
    *,
    product(1 - cleared / at_risk) OVER (PARTITION BY onset_month ORDER BY follow_up_days) AS still_positive
FROM steps

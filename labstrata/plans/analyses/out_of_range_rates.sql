SELECT
    de_origem,
    de_analito,
    count(*) AS judged_rows,
    count(*) FILTER (value < ref_low) AS below_rows,
    count(*) FILTER ((value < ref_low) IS NOT TRUE AND value > ref_high) AS above_rows,
    (below_rows + above_rows) / judged_rows AS outside_rate
FROM ranged_exams
WHERE de_analito IS NOT NULL AND value IS NOT NULL AND coalesce(ref_low, ref_high) IS NOT NULL
GROUP BY de_origem, de_analito

SELECT
    * EXCLUDE (dt_carga, value, worded, positive, ref_low, ref_high),
    CASE
        WHEN value IS NOT NULL THEN 'number'
        WHEN de_resultado SIMILAR TO '< ?-?\d{1,9}([.,]\d{1,6})?' THEN 'below_limit'
        WHEN de_resultado SIMILAR TO '> ?-?\d{1,9}([.,]\d{1,6})?' THEN 'above_limit'
        WHEN worded THEN 'qualitative'
        ELSE 'other'
    END AS result_kind,
    if(result_kind IN ('qualitative', 'other'), NULL, replace(ltrim(de_resultado, '<> '), ',', '.'))::DOUBLE
        AS result_value,
    ref_low,
    ref_high
FROM ranged_exams

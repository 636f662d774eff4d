SELECT
    de_resultado AS result_text,
    count(*) AS row_count,
    count(DISTINCT raw_result) AS spellings,
    count(DISTINCT de_analito) AS analytes,
    de_resultado SIMILAR TO '[a-záéíóúãõç +*~-]+' AS qualitative
FROM cleaned_exams
WHERE de_resultado SIMILAR TO '\D+'
GROUP BY de_resultado

WITH moments AS (
    SELECT
        de_analito,
        coalesce(de_unidade, '') AS de_unidade,
        count(*) AS row_count,
        avg(value) AS mean_value,
        avg(vl_idade) AS mean_age,
        avg(male) AS mean_male,
        var_pop(vl_idade) AS age_age,
        var_pop(male) AS male_male,
        covar_pop(vl_idade, male) AS age_male,
        covar_pop(vl_idade, value) AS age_value,
        covar_pop(male, value) AS male_value
    FROM (SELECT *, (ic_sexo = 'M')::INTEGER AS male FROM pairs)
    WHERE ic_sexo IN ('F', 'M')
        AND aa_nascimento SIMILAR TO '\d{4}'
        AND aa_nascimento BETWEEN '1905' AND '2024'
        AND value IS NOT NULL
        AND de_analito IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT vl_idade) FILTER (male = 1) >= 10
        AND count(DISTINCT vl_idade) FILTER (male = 0) >= 10
),
solved AS (
    SELECT
        *,
        age_age * male_male - age_male * age_male AS determinant,
        (age_value * male_male - male_value * age_male) / determinant AS per_year,
        (male_value * age_age - age_value * age_male) / determinant AS male_effect
    FROM moments
)
SELECT
    de_analito,
    de_unidade,
    row_count,
    mean_value - per_year * mean_age - male_effect * mean_male AS intercept,
    per_year,
    male_effect
FROM solved

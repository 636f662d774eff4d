"""Regression of each analyte's results on age and sex."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, try_divide, when

from labstrata.clinical.observations import SERIES_KEY, filter_numeric_exams
from labstrata.functions.numbers import MILLION, to_fixed_point
from labstrata.functions.text import extract_first_group
from labstrata.hospital import MAX_AGE, PATIENT_ID, SEXES


def fit_age_sex_regression(
    patients: DataFrame, exams: DataFrame, year: int, min_ages: int = 10
) -> DataFrame:
    """Fit value = intercept + per_year * age + male_effect by least squares for each series.

    All series are fitted at once. The service rows are aggregated by sex and age, and the model is
    solved in closed form: the slope is the pooled within-sex slope, and each sex's line passes
    through its means. A series needs at least `min_ages` distinct ages for each sex.
    """
    age = year - extract_first_group(col("aa_nascimento"), "([0-9]{4})").cast("int")
    demographics = (
        patients.filter(col("ic_sexo").isin(*SEXES) & (age >= 0) & (age < MAX_AGE))
        .groupBy(PATIENT_ID, (col("ic_sexo") == "M").alias("male"), age.alias("age"))
        .count()
    )
    patient_totals = (
        filter_numeric_exams(exams)
        .groupBy(PATIENT_ID, *SERIES_KEY)
        .agg(
            count("*").alias("results"),
            F.sum(to_fixed_point(col("value"))).alias("total"),
        )
    )
    age_sex_totals = (
        patient_totals.join(demographics, PATIENT_ID)
        .groupBy(*SERIES_KEY, "male", "age")
        .agg(
            F.sum(col("count") * col("results")).alias("rows"),
            (F.sum(col("count") * col("total")) / MILLION).alias("total"),
        )
    )
    sex_window = Window.partitionBy(*SERIES_KEY, "male")
    num_rows, is_male = col("rows"), col("male")
    centered_age = col("age") - col("mean_age")
    slope = try_divide(
        F.sum(centered_age * (col("total") - num_rows * col("mean_value"))),
        F.sum(num_rows * centered_age**2),
    )

    def compute_intercept(is_sex: Column) -> Column:
        return F.max(when(is_sex, col("mean_value"))) - slope * F.max(
            when(is_sex, col("mean_age"))
        )

    return (
        age_sex_totals.withColumn(
            "mean_age",
            F.sum(num_rows * col("age")).over(sex_window)
            / F.sum(num_rows).over(sex_window),
        )
        .withColumn(
            "mean_value",
            F.sum("total").over(sex_window) / F.sum(num_rows).over(sex_window),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(num_rows).alias("row_count"),
            compute_intercept(~is_male).alias("intercept"),
            slope.alias("per_year"),
            (compute_intercept(is_male) - compute_intercept(~is_male)).alias(
                "male_effect"
            ),
            least(count_if(is_male), count_if(~is_male)).alias("ages"),
        )
        .filter(col("ages") >= min_ages)
        .drop("ages")
    )

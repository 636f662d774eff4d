"""Virus test positivity rates and follow-up analyses of positive patients."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    lit,
    product,
    trunc,
    when,
)

from labstrata.clinical.observations import (
    COLLECTION_DATE,
    SERIES_KEY,
    filter_dated_exams,
    filter_numeric_exams,
    filter_conclusive_virus_tests,
)
from labstrata.functions.dates import week_start
from labstrata.functions.numbers import age_in
from labstrata.functions.text import empty_to_null
from labstrata.hospital import MAX_AGE, PATIENT_ID, SEXES
from labstrata.operators.joins import join_group_aggregates, join_skewed
from labstrata.operators.ranking import MEDIAN, quantile, rank_value_counts
from labstrata.sources.scratch import materialize

# The antibody test analyte and its two conclusive results after cleaning.
ANTIBODY_TEST = "COVID-19 IgG"
REACTIVE = "reagente"
NON_REACTIVE = "não reagente"


def weekly_by_state(patients: DataFrame, exams: DataFrame) -> DataFrame:
    """Compute the number of tested patients and their positivity rate per state and week."""
    tests = filter_dated_exams(filter_conclusive_virus_tests(exams)).withColumn(
        "week_start", week_start(col(COLLECTION_DATE))
    )
    patients = patients.withColumn("cd_uf", empty_to_null(col("cd_uf")))
    return _compute_positivity(patients, ["cd_pais", "cd_uf"], tests, ["week_start"])


def by_age_and_sex(patients: DataFrame, exams: DataFrame, year: int) -> DataFrame:
    """Compute the number of tested patients and the share ever positive per ten-year age band and sex.

    Invalid ages and unknown sexes are grouped under null.
    """
    age = age_in(year, col("aa_nascimento"))
    sex = col("ic_sexo")
    demographics = patients.select(
        PATIENT_ID,
        when((age >= 0) & (age < MAX_AGE), floor(age / 10) * 10)
        .cast("int")
        .alias("age_band"),
        when(sex.isin(*SEXES), sex).alias("ic_sexo"),
    )
    return _compute_positivity(
        demographics, ["age_band", "ic_sexo"], filter_conclusive_virus_tests(exams), []
    )


def days_to_negative(exams: DataFrame) -> DataFrame:
    """Compute each positive patient's days from onset to the next negative day, or else to their last test.

    A day with any positive test counts as positive. Each window partition has one row per test day.
    """
    patient_window = Window.partitionBy(PATIENT_ID)
    test_date = col(COLLECTION_DATE)
    is_positive = col("positive")
    onset = col("first_positive")
    clearance = col("first_negative")
    return (
        filter_dated_exams(filter_conclusive_virus_tests(exams))
        .groupBy(PATIENT_ID, COLLECTION_DATE)
        .agg(bool_or(is_positive).alias("positive"))
        .withColumn(
            "first_positive", F.min(when(is_positive, test_date)).over(patient_window)
        )
        .filter(test_date >= onset)
        .groupBy(PATIENT_ID, "first_positive")
        .agg(
            F.min(when(~is_positive, test_date)).alias("first_negative"),
            F.max(when(is_positive, test_date)).alias("last_positive"),
            F.max(test_date).alias("last_tested"),
        )
        .select(
            PATIENT_ID,
            onset,
            clearance,
            clearance.isNotNull().alias("cleared"),
            datediff(coalesce(clearance, "last_tested"), onset).alias("follow_up_days"),
            coalesce(col("last_positive") > clearance, lit(False)).alias(
                "positive_again"
            ),
        )
    )


def clearance_curve(exams: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier share of patients still positive by follow-up day and month of onset.

    Patients who never had a negative test count as positive until their last test and are then
    `censored`. Averaging only over patients who cleared would underestimate recovery time.
    """
    month_window = Window.partitionBy("onset_month")
    follow_up_days = col("follow_up_days")
    cleared = col("cleared")
    return (
        days_to_negative(exams)
        .groupBy(trunc("first_positive", "month").alias("onset_month"), follow_up_days)
        .agg(count_if(cleared).alias("cleared"), count_if(~cleared).alias("censored"))
        .withColumn(
            "at_risk",
            F.sum(cleared + col("censored")).over(
                month_window.orderBy(follow_up_days.desc())
            ),
        )
        .withColumn(
            "still_positive",
            product(1 - cleared / col("at_risk")).over(
                month_window.orderBy(follow_up_days)
            ),
        )
    )


def antibody_response(exams: DataFrame) -> DataFrame:
    """Compute the share of patients with antibodies by week since their first positive virus test.

    Patients who never tested positive are grouped under a null `week_offset`, which shows how many
    infections the virus tests missed.
    """
    result = col("de_resultado")
    daily_results = (
        filter_dated_exams(
            exams.filter(
                (col("de_analito") == ANTIBODY_TEST)
                & result.isin(REACTIVE, NON_REACTIVE)
            )
        )
        .groupBy(PATIENT_ID, COLLECTION_DATE)
        .agg(bool_or(result == REACTIVE).alias("reactive"))
    )
    return (
        daily_results.join(_get_onset_dates(exams), PATIENT_ID, "left")
        .groupBy(PATIENT_ID, _weeks_since_onset().alias("week_offset"))
        .agg(bool_or("reactive").alias("reactive"))
        .groupBy("week_offset")
        .agg(count("*").alias("tested"), count_if("reactive").alias("reactive"))
        .withColumn("reactive_share", col("reactive") / col("tested"))
    )


def labs_around_onset(
    exams: DataFrame, first_week: int = -2, last_week: int = 3
) -> DataFrame:
    """Compute weekly medians per series around onset; week 0 starts at a patient's first positive test."""
    results = exams.select(PATIENT_ID, "dt_coleta", "de_resultado", *SERIES_KEY)
    group_cols = (*SERIES_KEY, "week_offset")
    counts = (
        filter_numeric_exams(
            filter_dated_exams(
                join_skewed(results, materialize(_get_onset_dates(exams)), [PATIENT_ID])
            )
        )
        .withColumn("week_offset", _weeks_since_onset())
        .filter(col("week_offset").between(first_week, last_week))
        .groupBy(*group_cols, PATIENT_ID, "value")
        .count()
    )
    group_sizes = counts.groupBy(*group_cols).agg(
        F.sum("count").alias("value_count"),
        count_distinct(PATIENT_ID).alias("patients"),
    )
    weights = counts.groupBy(*group_cols, "value").agg(F.sum("count").alias("weight"))
    medians = (
        rank_value_counts(weights, group_cols)
        .groupBy(*group_cols)
        .agg(quantile(MEDIAN).alias("median_value"))
    )
    return join_group_aggregates(group_sizes, medians, group_cols)


def _get_onset_dates(exams: DataFrame) -> DataFrame:
    return (
        filter_dated_exams(filter_conclusive_virus_tests(exams).filter("positive"))
        .groupBy(PATIENT_ID)
        .agg(F.min(COLLECTION_DATE).alias("onset"))
    )


def _weeks_since_onset() -> Column:
    return floor(datediff(COLLECTION_DATE, "onset") / 7).cast("int")


def _compute_positivity(
    patients: DataFrame,
    group_cols: Sequence[str],
    tests: DataFrame,
    period_cols: Sequence[str],
) -> DataFrame:
    """Count tested and positive patients and compute the positivity rate per group and period.

    Both sides are reduced to one row per patient and group or period before the join, so no
    distinct count is needed.
    """
    patient_groups = patients.select(PATIENT_ID, *group_cols).distinct()
    outcomes = tests.groupBy(PATIENT_ID, *period_cols).agg(
        bool_or("positive").alias("positive")
    )
    return (
        patient_groups.join(outcomes, PATIENT_ID)
        .groupBy(*group_cols, *period_cols)
        .agg(count("*").alias("tested"), count_if("positive").alias("positive"))
        .withColumn("positivity", col("positive") / col("tested"))
    )

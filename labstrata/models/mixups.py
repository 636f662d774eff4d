"""Detection of sample mix-ups: collections that fit the population better than the patient's history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    var_pop,
)

from labstrata.clinical.observations import (
    COLLECTION_DATE,
    SERIES_KEY,
    filter_dated_exams,
    filter_numeric_exams,
)
from labstrata.functions.numbers import exact_mean, signed_log
from labstrata.hospital import PATIENT_ID
from labstrata.operators.joins import join_group_aggregates
from labstrata.operators.ranking import with_rank
from labstrata.operators.shapes import union_by_name
from labstrata.sources.scratch import materialize

# Degrees of freedom of the Student's t-distributions. Heavy tails limit the influence of any one result.
T_DEGREES_OF_FREEDOM = 4

# Prior weight of a series' typical day-to-day variance, in days of patient history.
PRIOR_DAYS = 4

# Half of a normal distribution lies within this many standard deviations of its mean.
QUARTILE_Z_SCORE = 0.6745

# An ID with one analyte measured on more days than this is assumed to be shared by multiple patients.
MAX_DAYS_PER_PATIENT = 60


def rank_collections(
    exams: DataFrame, min_analytes: int = 3, min_series_days: int = 30
) -> DataFrame:
    """Rank the collections that have comparable patient history by likelihood of a sample mix-up.

    Each result gives a log-likelihood ratio of the population distribution against the patient's
    other days. Analytes that vary between patients but are stable within one therefore weigh most.
    `score` sums the ratios except the largest, that of `strongest_analyte`, because a single outlier
    suggests a data entry error or a real change, whereas a swapped sample affects many analytes.
    A score above 0 means the collection more likely came from another patient.

    Under a catch-all ID, every sample looks like a mix-up. Its collections are flagged as
    `shared_id` and left unranked.
    """
    results = materialize(_with_patient_history(exams))
    log_ratio = col("evidence")
    max_history_days = F.max("history_days").over(Window.partitionBy(PATIENT_ID))
    collections = materialize(
        join_group_aggregates(
            results,
            materialize(_population_stats(results, min_series_days)),
            SERIES_KEY,
        )
        .withColumn("evidence", _mixup_log_likelihood_ratio())
        .groupBy(PATIENT_ID, COLLECTION_DATE)
        .agg(
            F.round(F.sum(log_ratio) - F.max(log_ratio), 6).alias("score"),
            count("*").alias("analytes"),
            count_if(log_ratio > 0).alias("suspect_analytes"),
            F.max(struct(log_ratio, "de_analito"))["de_analito"].alias(
                "strongest_analyte"
            ),
            F.max("other_days").alias("history_days"),
        )
        .withColumn("shared_id", max_history_days >= MAX_DAYS_PER_PATIENT)
        .filter(col("analytes") >= min_analytes)
    )
    ranked = with_rank(collections.filter(~col("shared_id")), "score", "suspicion_rank")
    return union_by_name([ranked, collections.filter("shared_id")]).select(
        "suspicion_rank", *collections.columns
    )


def _with_patient_history(exams: DataFrame) -> DataFrame:
    """Compute each day's signed-log `level` and the patient's leave-one-out mean and sum of squared deviations."""
    history_window = Window.partitionBy(PATIENT_ID, *SERIES_KEY)
    level = col("level")
    mean = col("mean")
    other_days = col("other_days")
    other_mean = mean - (level - mean) / other_days
    other_sum_squares = col("variance") * (other_days + 1) - (level - mean) * (
        level - other_mean
    )
    return (
        filter_dated_exams(filter_numeric_exams(exams))
        .groupBy(PATIENT_ID, *SERIES_KEY, COLLECTION_DATE)
        .agg(signed_log(exact_mean(col("value"))).alias("level"))
        .select(
            "*",
            (count("*").over(history_window) - 1).alias("other_days"),
            avg(level).over(history_window).alias("mean"),
            var_pop(level).over(history_window).alias("variance"),
        )
        .filter(other_days > 0)
        .withColumns(
            {
                "other_mean": other_mean,
                "other_squares": greatest(other_sum_squares, lit(0)),
            }
        )
        .drop("mean", "variance")
    )


def _population_stats(results: DataFrame, min_series_days: int) -> DataFrame:
    """Compute each series' median (`centre`) and robust `overall` and `within`-patient standard deviations."""
    quartiles = percentile_approx("level", [0.25, 0.5, 0.75])
    scaled_residual = F.abs(col("level") - col("other_mean")) / sqrt(
        1 + 1 / col("other_days")
    )
    return (
        results.groupBy(*SERIES_KEY)
        .agg(
            quartiles[1].alias("centre"),
            ((quartiles[2] - quartiles[0]) / (2 * QUARTILE_Z_SCORE)).alias("overall"),
            (percentile_approx(scaled_residual, 0.5) / QUARTILE_Z_SCORE).alias(
                "within"
            ),
            count("*").alias("days"),
        )
        .filter((col("days") >= min_series_days) & (least("overall", "within") > 1e-9))
    )


def _mixup_log_likelihood_ratio() -> Column:
    """Return a level's log-likelihood ratio of the population model against the patient model.

    The patient's mean is shrunk toward the population median. Higher between-patient variance and
    a longer history give the patient's mean more weight.
    """
    level = col("level")
    median = col("centre")
    days = col("other_days")
    between_var = greatest(col("overall") ** 2 - col("within") ** 2, lit(0))
    within_var = (PRIOR_DAYS * col("within") ** 2 + col("other_squares")) / (
        PRIOR_DAYS + days - 1
    )
    patient_weight = between_var / (between_var + within_var / days)
    expected = median + patient_weight * (col("other_mean") - median)
    patient_log_density = _student_t_log_density(
        level - expected, sqrt(within_var * (1 + patient_weight / days))
    )
    return _student_t_log_density(level - median, col("overall")) - patient_log_density


def _student_t_log_density(residual: Column, scale: Column) -> Column:
    """Return the Student's t log density, up to a constant that cancels in the ratio."""
    return -log(scale) - (T_DEGREES_OF_FREEDOM + 1) / 2 * log1p(
        (residual / scale) ** 2 / T_DEGREES_OF_FREEDOM
    )

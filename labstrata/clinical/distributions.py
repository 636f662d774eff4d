"""Distributions and correlations of numeric results by analyte."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    percentile_approx,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from labstrata.clinical.observations import SERIES_KEY, filter_numeric_exams
from labstrata.functions.numbers import exact_mean, parse_range
from labstrata.hospital import PATIENT_ID
from labstrata.operators.joins import join_group_aggregates
from labstrata.operators.moments import correlation_matrix, describe_values
from labstrata.operators.ranking import (
    magnitude_bucket,
    quantile,
    rank_value_counts,
    value_counts,
)
from labstrata.operators.trimming import trim_outliers
from labstrata.sources.scratch import materialize
from labstrata.specs import LOAD_DATE

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# By convention, a population stability index (PSI) above this threshold indicates a major shift.
MAX_STABILITY_INDEX = 0.25
QUANTILE_BINS = 5

# Lower bound on a bin's share of the values, to avoid log(0) for empty bins.
MIN_BIN_SHARE = 0.005

# For sample sizes n and m over nine bins, PSI exceeds this factor times (1/n + 1/m) by chance with p = 0.001.
PSI_NOISE_FACTOR = 26.1


def series_statistics(exams: DataFrame) -> DataFrame:
    """Compute the exact count, min, max, mean, spread and quartiles of each series."""
    counts = value_counts(filter_numeric_exams(exams), SERIES_KEY)
    quartiles = (
        rank_value_counts(counts, SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            *(
                quantile(Fraction(percent, 100)).alias(f"p{percent}")
                for percent in (25, 50, 75)
            )
        )
    )
    return join_group_aggregates(
        describe_values(counts, SERIES_KEY), quartiles, SERIES_KEY
    )


def percentiles_per_load(exams: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per series and load, for drift monitoring."""
    percents = (5, 50, 95)
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return (
        filter_numeric_exams(exams)
        .groupBy(LOAD_DATE, *SERIES_KEY)
        .agg(
            count("*").alias("value_count"),
            *(
                estimates[index].alias(f"p{percent:02}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def drift_per_load(exams: DataFrame, min_values: int = 100) -> DataFrame:
    """Measure distribution drift per series and load against a baseline of all earlier loads.

    `stability_index` is the PSI over the baseline quintiles, and is null for a series' first load.
    Values on each bin edge get a separate bin, so both decreases and increases are detected in a
    previously constant series. An `alert` requires `min_values` in both samples and a PSI above both
    the major-shift and noise thresholds. Later loads never change existing rows.
    """
    load_keys = [LOAD_DATE, *SERIES_KEY]
    load_window = Window.partitionBy(*load_keys)
    baseline_weight = col("earlier")
    cumulative_baseline = F.sum(baseline_weight).over(load_window.orderBy("cell"))

    def count_bin_edges(cumulative_count: Column) -> Column:
        return least(
            floor(try_divide(cumulative_count * QUANTILE_BINS, "earlier_count")),
            lit(QUANTILE_BINS - 1),
        )

    def compute_bin_share(weight_col: str, total_col: str) -> Column:
        return greatest(try_divide(F.sum(weight_col), total_col), lit(MIN_BIN_SHARE))

    actual_share = col("found")
    expected_share = col("usual")
    psi = col("stability_index")
    value_count = col("value_count")
    baseline_count = col("earlier_count")
    has_enough_values = least(value_count, baseline_count) >= min_values
    noise_threshold = PSI_NOISE_FACTOR * (
        1 / value_count + try_divide(lit(1), baseline_count)
    )
    return (
        _build_load_histograms(exams)
        .withColumns(
            {
                "value_count": F.sum("weight").over(load_window),
                "earlier_count": F.sum(baseline_weight).over(load_window),
            }
        )
        .withColumn(
            "bin",
            count_bin_edges(cumulative_baseline - baseline_weight)
            + count_bin_edges(cumulative_baseline),
        )
        .groupBy(*load_keys, value_count, baseline_count, "bin")
        .agg(
            compute_bin_share("weight", "value_count").alias("found"),
            compute_bin_share("earlier", "earlier_count").alias("usual"),
        )
        .groupBy(*load_keys, value_count, baseline_count)
        .agg(
            when(
                baseline_count > 0,
                F.sum(
                    (actual_share - expected_share) * log(actual_share / expected_share)
                ),
            ).alias("stability_index")
        )
        .withColumn(
            "alert",
            has_enough_values & (psi > MAX_STABILITY_INDEX) & (psi > noise_threshold),
        )
    )


def _build_load_histograms(exams: DataFrame) -> DataFrame:
    """Count values per series and bucket (`cell`) for each load (`weight`) and all prior loads (`earlier`).

    Buckets are 0.4% wide, so a series has at most on the order of 10,000, regardless of its row count.
    """
    bucket = magnitude_bucket(col("value")).alias("cell")
    counts = materialize(
        filter_numeric_exams(exams).groupBy(LOAD_DATE, *SERIES_KEY, bucket).count()
    )
    loads = counts.groupBy(*SERIES_KEY).agg(collect_set(LOAD_DATE).alias("loads"))
    bucket_counts = counts.groupBy(*SERIES_KEY, "cell").agg(
        map_from_entries(collect_list(struct(LOAD_DATE, "count"))).alias("by_load")
    )
    cumulative_window = Window.partitionBy(*SERIES_KEY, "cell").orderBy(LOAD_DATE)
    return (
        join_group_aggregates(bucket_counts, loads, SERIES_KEY)
        .withColumn(LOAD_DATE, explode("loads"))
        .select(
            LOAD_DATE,
            *SERIES_KEY,
            "cell",
            zeroifnull(try_element_at("by_load", LOAD_DATE)).alias("weight"),
        )
        .withColumn("earlier", F.sum("weight").over(cumulative_window) - col("weight"))
    )


def out_of_range_rates(exams: DataFrame) -> DataFrame:
    """Compute the rate of values outside their reported reference range, per origin and analyte."""
    low, high = parse_range(col("de_valor_referencia"))
    value = col("value")
    range_flag = when(value < col("low"), -1).when(value > col("high"), 1).otherwise(0)
    # Use null to exclude rows without a range from the count; a filter would parse each range twice.
    range_flag_or_null = when(coalesce("low", "high").isNotNull(), range_flag)
    return (
        filter_numeric_exams(exams)
        .withColumns({"low": low, "high": high})
        .groupBy("de_origem", "de_analito")
        .agg(
            count(range_flag_or_null).alias("judged_rows"),
            count_if(range_flag < 0).alias("below_rows"),
            count_if(range_flag > 0).alias("above_rows"),
        )
        .filter(col("judged_rows") > 0)
        .withColumn(
            "outside_rate", (col("below_rows") + col("above_rows")) / col("judged_rows")
        )
    )


def estimate_reference_intervals(exams: DataFrame, min_values: int = 120) -> DataFrame:
    """Estimate the central 95% interval of each series with at least `min_values`, after trimming outliers."""
    counts = value_counts(filter_numeric_exams(exams), SERIES_KEY)
    series_sizes = counts.groupBy(*SERIES_KEY).agg(F.sum("weight").alias("value_count"))
    eligible_counts = materialize(
        join_group_aggregates(
            counts, series_sizes.filter(col("value_count") >= min_values), SERIES_KEY
        )
    )
    return (
        rank_value_counts(trim_outliers(eligible_counts, SERIES_KEY), SERIES_KEY)
        .groupBy(*SERIES_KEY, "value_count")
        .agg(
            F.sum("weight").alias("kept_count"),
            F.max("passes").alias("rounds"),
            quantile(Fraction(1, 40)).alias("ref_low"),
            quantile(Fraction(39, 40)).alias("ref_high"),
        )
    )


def series_correlations(exams: DataFrame, min_patients: int = 30) -> DataFrame:
    """Correlate per-patient means for each pair of series with at least `min_patients` in common.

    Series with too few patients cannot form such a pair and are filtered out first. The rest get
    numeric IDs, so the matrix is aggregated on integer keys instead of four string columns.
    """
    patient_means = materialize(
        filter_numeric_exams(exams)
        .groupBy(PATIENT_ID, *SERIES_KEY)
        .agg(exact_mean(col("value")).alias("level"))
    )
    series_ids = materialize(
        patient_means.groupBy(*SERIES_KEY)
        .count()
        .filter(col("count") >= min_patients)
        .select(*SERIES_KEY, monotonically_increasing_id().alias("variable"))
    )
    observations = join_group_aggregates(
        patient_means, series_ids, SERIES_KEY
    ).withColumnRenamed(PATIENT_ID, "subject")
    matrix = correlation_matrix(observations, series_ids.count()).filter(
        col("subjects") >= min_patients
    )
    for side in ("a", "b"):
        matrix = matrix.join(
            series_ids.select("variable", struct(*SERIES_KEY)).toDF(
                side, f"series_{side}"
            ),
            side,
        )
    first_series = least("series_a", "series_b")
    second_series = greatest("series_a", "series_b")
    return matrix.select(
        first_series["de_analito"].alias("analyte_a"),
        first_series["de_unidade"].alias("unit_a"),
        second_series["de_analito"].alias("analyte_b"),
        second_series["de_unidade"].alias("unit_b"),
        col("subjects").alias("patients"),
        "correlation",
    )

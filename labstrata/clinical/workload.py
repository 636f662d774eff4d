"""Workload metrics: exam volumes per origin and exams frequently ordered together."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    size,
    sort_array,
    trunc,
    try_divide,
    unix_date,
)

from labstrata.clinical.observations import COLLECTION_DATE, filter_dated_exams
from labstrata.hospital import PATIENT_ID
from labstrata.operators.joins import join_group_aggregates
from labstrata.sources.scratch import materialize

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def daily_volumes(exams: DataFrame) -> DataFrame:
    """Count `results` and distinct `patients` per origin and collection date."""
    return (
        filter_dated_exams(exams.groupBy("de_origem", "dt_coleta", PATIENT_ID).count())
        .groupBy("de_origem", COLLECTION_DATE)
        .agg(
            F.sum("count").alias("results"),
            count_distinct(PATIENT_ID).alias("patients"),
        )
    )


def volume_trend(exams: DataFrame) -> DataFrame:
    """Return daily volumes with a moving average over seven calendar days and a running total."""
    origin_window = Window.partitionBy("de_origem").orderBy(unix_date(COLLECTION_DATE))
    return daily_volumes(exams).withColumns(
        {
            "results_avg_7d": F.sum("results").over(origin_window.rangeBetween(-6, 0))
            / 7,
            "results_to_date": F.sum("results").over(origin_window),
        }
    )


def repeat_orders(exams: DataFrame, within_days: int = 2) -> DataFrame:
    """Count, per exam, the orders placed within `within_days` of the patient's previous order.

    An order is a distinct (patient, exam, day). Early repeats help labs identify unnecessary testing.
    """
    gap = datediff(
        COLLECTION_DATE,
        lag(COLLECTION_DATE).over(
            Window.partitionBy(PATIENT_ID, "de_exame").orderBy(COLLECTION_DATE)
        ),
    )
    return (
        filter_dated_exams(exams)
        .select(PATIENT_ID, "de_exame", COLLECTION_DATE)
        .distinct()
        .withColumn("gap", gap)
        .groupBy("de_exame")
        .agg(
            count_if(col("gap").isNull()).alias("patients"),
            count("*").alias("orders"),
            count_if(col("gap") <= within_days).alias("early_repeats"),
        )
        .withColumn("early_repeat_share", col("early_repeats") / col("orders"))
    )


def monthly_summaries(exams: DataFrame) -> DataFrame:
    """Return the `results` count and a HyperLogLog `sketch` of patient IDs per origin and month."""
    return (
        filter_dated_exams(exams)
        .groupBy("de_origem", trunc(COLLECTION_DATE, "month").alias("month_start"))
        .agg(
            count("*").alias("results"),
            hll_sketch_agg(PATIENT_ID, SKETCH_BITS).alias("sketch"),
        )
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Aggregate result counts and approximate distinct patients over a cube of origin and month."""
    group_levels = lit(["origin_month", "origin", "month", "all"])
    return (
        summaries.cube("de_origem", "month_start")
        .agg(
            group_levels[grouping_id().cast("int")].alias("group_level"),
            F.sum("results").alias("results"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
        )
        .select("group_level", "de_origem", "month_start", "results", "patients")
    )


def frequent_exam_sets(
    exams: DataFrame, min_support: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Find exam sets that occur in at least `min_support` of visits; a visit is a (patient, day) pair.

    Infrequent exams are pruned before each visit's exams are collected, so baskets stay small even
    for a shared placeholder patient ID.
    """
    orders = materialize(
        filter_dated_exams(exams)
        .select(PATIENT_ID, COLLECTION_DATE, "de_exame")
        .distinct()
    )
    visit_count = orders.select(PATIENT_ID, COLLECTION_DATE).distinct().count()
    min_count = ceil(visit_count * min_support)
    frequent_exams = materialize(
        orders.groupBy("de_exame").count().filter(col("count") >= min_count)
    )
    baskets = materialize(
        join_group_aggregates(orders, frequent_exams, ["de_exame"], "left_semi")
        .groupBy(PATIENT_ID, COLLECTION_DATE)
        .agg(collect_list("de_exame").alias("items"))
        .select("items")
    )
    # FPGrowth uses ceil(support * basket count); subtract 0.5 so floating-point error can't add one.
    adjusted_support = max(min_count - 0.5, 0) / max(baskets.count(), min_count, 1)
    return (
        FPGrowth(minSupport=adjusted_support)
        .fit(baskets)
        .freqItemsets.select(
            sort_array("items").alias("exam_set"),
            size("items").alias("set_size"),
            col("freq").alias("visits"),
            try_divide("freq", lit(visit_count)).alias("support"),
        )
    )

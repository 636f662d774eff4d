"""Per-patient time series of exam results.

Rows are aggregated by day before any window function is applied, so window size is bounded by the
number of days rather than by a patient's row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, lag

from labstrata.clinical.observations import (
    COLLECTION_DATE,
    SERIES_KEY,
    filter_dated_exams,
    filter_numeric_exams,
)
from labstrata.hospital import PATIENT_ID
from labstrata.operators.shapes import union_by_name
from labstrata.operators.skew import split_for_sort_aggregation
from labstrata.operators.winners import max_per_key
from labstrata.specs import LOAD_DATE


def latest_results(exams: DataFrame) -> DataFrame:
    """Return the latest result per patient and analyte, breaking same-day ties by latest load date."""
    key_cols = [PATIENT_ID, "de_analito"]
    order_cols = [COLLECTION_DATE, LOAD_DATE, "de_resultado", "de_unidade"]
    aggregates = F.min(COLLECTION_DATE).alias("first_collected_on"), count("*").alias(
        "result_count"
    )
    splits = split_for_sort_aggregation(
        filter_dated_exams(exams.dropna(subset="de_analito")).select(
            *key_cols, *order_cols
        ),
        key_cols,
    )
    return union_by_name(
        max_per_key(split, key_cols, order_cols, *aggregates) for split in splits
    ).drop(LOAD_DATE)


def result_jumps(
    exams: DataFrame, factor: float = 2.0, within_days: int = 7
) -> DataFrame:
    """Return days when a patient's daily maximum rose or fell by at least `factor` from the previous one."""
    series_window = Window.partitionBy(PATIENT_ID, *SERIES_KEY).orderBy(COLLECTION_DATE)
    current = col("result_value")
    previous = col("previous_value")
    return (
        filter_dated_exams(filter_numeric_exams(exams).filter(col("value") > 0))
        .groupBy(PATIENT_ID, *SERIES_KEY, COLLECTION_DATE)
        .agg(F.max("value").alias("result_value"))
        .withColumns(
            {
                "previous_on": lag(COLLECTION_DATE).over(series_window),
                "previous_value": lag(current).over(series_window),
            }
        )
        .filter(datediff(COLLECTION_DATE, "previous_on") <= within_days)
        .filter((current >= factor * previous) | (factor * current <= previous))
    )


def care_episodes(exams: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Sessionize each patient's collection days into episodes with gaps of at most `max_gap_days`."""
    patient_window = Window.partitionBy(PATIENT_ID).orderBy(COLLECTION_DATE)
    gap = col("gap")
    return (
        filter_dated_exams(exams)
        .groupBy(PATIENT_ID, COLLECTION_DATE, "de_origem")
        .count()
        .withColumn(
            "gap", datediff(COLLECTION_DATE, lag(COLLECTION_DATE).over(patient_window))
        )
        .withColumn(
            "episode_no",
            (count_if(gap > max_gap_days).over(patient_window) + 1).cast("int"),
        )
        .groupBy(PATIENT_ID, "episode_no")
        .agg(
            F.min(COLLECTION_DATE).alias("first_day"),
            F.max(COLLECTION_DATE).alias("last_day"),
            count_if(~gap.eqNullSafe(0)).alias("collection_days"),
            F.sum("count").alias("results"),
            count_distinct("de_origem").alias("origins"),
        )
    )

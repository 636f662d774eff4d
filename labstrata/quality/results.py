"""Audits of how and when results are reported."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    struct,
    try_divide,
    when,
)

from labstrata.clinical.observations import SERIES_KEY, filter_numeric_exams
from labstrata.functions.dates import parse_day
from labstrata.functions.text import clean_text, has_words, is_filled, is_qualitative
from labstrata.operators.joins import join_group_aggregates
from labstrata.operators.ranking import (
    MEDIAN,
    quantile,
    rank_value_counts,
    value_counts,
)
from labstrata.specs import LOAD_DATE


def result_vocabulary(raw_exams: DataFrame) -> DataFrame:
    """Return each cleaned, digit-free result with its count of raw spellings and a `qualitative` flag.

    Rows are pre-aggregated by raw text to avoid cleaning the same spelling once per row.
    """
    raw_result = col("de_resultado")
    return (
        raw_exams.filter(~raw_result.rlike("[0-9]") & has_words(raw_result))
        .groupBy(raw_result, "de_analito")
        .count()
        .groupBy(clean_text(raw_result).alias("result_text"))
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct(raw_result).alias("spellings"),
            count_distinct("de_analito").alias("analytes"),
        )
        .withColumn("qualitative", is_qualitative(col("result_text")))
    )


def arrival_lag(exams: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize the lag in days from collection to load for each origin of valid exams.

    Undated and future-dated rows are counted but excluded from the percentiles.
    """
    lag_days = col("value")
    lag_counts = (
        exams.groupBy("de_origem", "dt_coleta", LOAD_DATE)
        .count()
        .groupBy(
            "de_origem", datediff(LOAD_DATE, parse_day(col("dt_coleta"))).alias("value")
        )
        .agg(F.sum("count").alias("rows"))
    )

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("rows")).otherwise(0)

    return (
        rank_value_counts(
            lag_counts.withColumn("weight", row_count_if(lag_days >= 0)), ["de_origem"]
        )
        .groupBy("de_origem")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(row_count_if(lag_days.isNull())).alias("undated_rows"),
            F.sum(row_count_if(lag_days < 0)).alias("future_rows"),
            F.sum(row_count_if(lag_days > late_after_days)).alias("late_rows"),
            quantile(MEDIAN).alias("median_lag"),
            quantile(Fraction(95, 100)).alias("p95_lag"),
            F.max(when(lag_days >= 0, lag_days)).alias("max_lag"),
        )
    )


def unit_conflicts(exams: DataFrame) -> DataFrame:
    """For analytes reported in multiple units, compare each unit's median with the most frequent unit's."""
    numeric_exams = filter_numeric_exams(
        exams.filter(is_filled(col("de_analito")) & is_filled(col("de_unidade")))
    )
    unit_stats = (
        rank_value_counts(value_counts(numeric_exams, SERIES_KEY), SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(F.sum("weight").alias("row_count"), quantile(MEDIAN).alias("median_value"))
    )
    most_frequent_unit = F.min(struct(-col("row_count"), "de_unidade", "median_value"))
    main_units = (
        unit_stats.groupBy("de_analito")
        .agg(most_frequent_unit.alias("main"), count("*").alias("units"))
        .filter(col("units") > 1)
    )
    return join_group_aggregates(unit_stats, main_units, ["de_analito"]).select(
        *unit_stats.columns,
        col("main.de_unidade").alias("main_unit"),
        try_divide("median_value", "main.median_value").alias("scale_ratio"),
    )

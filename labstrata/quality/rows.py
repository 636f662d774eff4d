"""Row- and column-level data quality audits for a single raw table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    struct,
    when,
)

from labstrata.functions.text import is_filled
from labstrata.operators.curation import is_valid, missing_fields
from labstrata.operators.shapes import union_by_name
from labstrata.specs import LOAD_DATE, TableSpec


def reject_reasons(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count rows per combination of missing required fields, with the first and last affected load.

    Valid rows form one extra group, so the same scan also gives the total row count. The
    unpartitioned window is safe because the number of required fields bounds its size.
    """
    return (
        rows.groupBy(missing_fields(rows, spec).alias("missing_fields"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(LOAD_DATE).alias("first_load"),
            F.max(LOAD_DATE).alias("last_load"),
        )
        .select(
            "missing_fields",
            "row_count",
            (col("row_count") / F.sum("row_count").over(Window.partitionBy())).alias(
                "share"
            ),
            "first_load",
            "last_load",
        )
        .filter(col("missing_fields") != "")
    )


def load_quality(
    rows: DataFrame, spec: TableSpec, baseline_loads: int = 4, alert_factor: float = 2.0
) -> DataFrame:
    """Compute each load's failure rate and flag it if it exceeds `alert_factor` times the trailing baseline.

    The unpartitioned window holds only one row per load.
    """
    baseline_window = Window.orderBy(LOAD_DATE).rowsBetween(-baseline_loads, -1)
    baseline_rate = F.sum("failed_rows").over(baseline_window) / F.sum(
        "row_count"
    ).over(baseline_window)
    exceeds_threshold = col("fail_rate") > alert_factor * col("baseline_rate")
    return (
        rows.groupBy(LOAD_DATE)
        .agg(
            F.count("*").alias("row_count"),
            count_if(~is_valid(rows, spec)).alias("failed_rows"),
        )
        .withColumn("fail_rate", col("failed_rows") / col("row_count"))
        .withColumn("baseline_rate", baseline_rate)
        .withColumn("alert", coalesce(exceeds_threshold, lit(False)))
    )


def column_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns in a single scan: exact counts, maximum length and most frequent value.

    Values are pre-aggregated, so a skewed value shuffles only one row per task.
    """
    value, count = col("value"), col("count")
    value_counts = (
        rows.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count null for each column so that an empty table still gets a profile.
    zero_counts = rows.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("negated"), value))
    )
    return (
        union_by_name([value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.sum(when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["negated"], lit(0)).alias("top_count"),
        )
    )


def format_violations(
    rows: DataFrame, format_checks: Mapping[str, Column]
) -> DataFrame:
    """Count non-empty values that fail their column's format check. Only violations are shuffled."""
    invalid_values = (
        when(
            is_filled(col(name)) & ~coalesce(is_well_formed, lit(False)), col(name)
        ).alias(name)
        for name, is_well_formed in format_checks.items()
    )
    return (
        rows.select(LOAD_DATE, *invalid_values)
        .unpivot(LOAD_DATE, list(format_checks), "column_name", "bad_value")
        .dropna(subset="bad_value")
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("row_count"), F.min(LOAD_DATE).alias("first_load"))
    )

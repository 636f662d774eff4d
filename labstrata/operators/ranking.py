"""Exact ranks and quantiles for groups that are too large to sort in a single task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from labstrata.functions.numbers import signed_log
from labstrata.operators.joins import join_group_aggregates

MEDIAN = Fraction(1, 2)

# Each bucket spans about 0.4% of its values' magnitude, which gives roughly
# 10,000 buckets between -1e9 and 1e9.
BUCKETS_PER_LOG_UNIT = 256


def with_cumulative_weights(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    bucket: Column,
    weight: Column,
) -> DataFrame:
    """Add `position`, the running sum of `weight` within each group, and the group's `total`.

    `bucket` must have bounded cardinality and be non-decreasing in the sort order. Buckets are
    sorted independently, and only their subtotals are accumulated per group.
    """
    bucketed_df = df.withColumn("_slice", bucket)
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group_cols,
            "_slice",
            (
                F.sum("_weight").over(group_window.orderBy("_slice")) - col("_weight")
            ).alias("_before"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucket_positions_df = bucketed_df.withColumn(
        "position", F.sum(weight).over(running_window)
    )
    return (
        join_group_aggregates(bucket_positions_df, offsets_df, [*group_cols, "_slice"])
        .withColumn("position", col("position") + col("_before"))
        .drop("_slice", "_before")
    )


def magnitude_bucket(value: Column) -> Column:
    """Return an order-preserving, log-scale bucket for a number of any magnitude."""
    return floor(signed_log(value) * BUCKETS_PER_LOG_UNIT)


def value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct `value` in each group, as `weight`."""
    return df.groupBy(*group_cols, "value").agg(count("*").alias("weight"))


def rank_value_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add cumulative positions to value counts so they can be aggregated with `quantile`."""
    value = col("value")
    return with_cumulative_weights(
        counts_df, group_cols, [value], magnitude_bucket(value), col("weight")
    )


def quantile(share: Fraction) -> Column:
    """Aggregate ranked values to the nearest-rank quantile, at 1-based position ceil(n * share)."""
    reaches_quantile = (
        col("position") * share.denominator >= col("total") * share.numerator
    )
    return F.min(when(reaches_quantile & (col("weight") > 0), col("value")))


def with_rank(df: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add each row's global rank by descending score. Ties get the same rank."""
    df = df.withColumn("value", -col(score_col))
    rank = col("position") - col("weight") + 1
    ranks_df = rank_value_counts(value_counts(df, []), []).select(
        "value", rank.alias(rank_col)
    )
    return join_group_aggregates(df, ranks_df, ["value"]).drop("value")

"""Iterative per-group outlier removal (sigma clipping), run to convergence."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from decimal import Decimal
from math import isqrt

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    col,
    collect_set,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    udf,
)

from labstrata.functions.numbers import to_fixed_point
from labstrata.operators.joins import join_group_aggregates
from labstrata.operators.shapes import union_by_name
from labstrata.sources.scratch import materialize

# Fixed-point values (millionths) are split into two digits in this base, so that the sum of even
# trillions of squares fits in Spark's 38-digit decimal precision.
BASE = 10**8

TAIL_VALUES = 1000


def trim_outliers(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    num_stddevs: int = 3,
    tail_size: int = TAIL_VALUES,
) -> DataFrame:
    """Return the value counts without outliers, with the number of `passes` that trimmed each group.

    Each pass removes all values more than `num_stddevs` sample standard deviations from the mean of
    the remaining values. Values have at most six decimal places and the arithmetic is fixed-point,
    so values that fall right on a bound are compared exactly.

    Each Spark job aggregates the remaining values per group and collects the `tail_size` smallest and
    largest. Passes then update the sums by subtraction until one trims beyond those tails, so
    `tail_size` affects the number of jobs but never the result. `counts_df` should be materialized.
    """
    counts_df = counts_df.withColumn(
        "scaled", to_fixed_point(col("value")).cast("long")
    )
    converged_dfs = []
    remaining_df = counts_df.withColumn("passes", lit(0))
    while True:
        sums_df = remaining_df.groupBy(*group_cols, "passes").agg(
            _exact_sums().alias("sums")
        )
        bounds_df = materialize(
            join_group_aggregates(
                sums_df, _collect_tails(remaining_df, group_cols, tail_size), group_cols
            )
            .withColumn("outcome", _trim_tail_bounds(num_stddevs))
            .select(*group_cols, "outcome.*")
        )
        converged_dfs.append(bounds_df.filter("is_final"))
        unconverged_df = bounds_df.filter(~col("is_final"))
        if unconverged_df.isEmpty():
            return _filter_within_bounds(
                counts_df, union_by_name(converged_dfs), group_cols
            ).drop("scaled")
        remaining_df = _filter_within_bounds(counts_df, unconverged_df, group_cols)


def _filter_within_bounds(
    counts_df: DataFrame, bounds_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    in_bounds = col("scaled").between(col("low"), col("high"))
    return join_group_aggregates(
        counts_df, bounds_df, group_cols, condition=in_bounds
    ).drop("low", "high", "is_final")


def _exact_sums() -> Column:
    """Aggregate the count, the sum, and the three base-`BASE` digits of the sum of squares."""
    scaled = col("scaled")
    low_digit = scaled % BASE
    high_digit = call_function("div", scaled, lit(BASE))
    terms = [
        lit(1),
        scaled,
        low_digit * low_digit,
        2 * low_digit * high_digit,
        high_digit * high_digit,
    ]
    return array(
        *(
            F.sum(col("weight").cast("decimal(19, 0)") * term.cast("decimal(18, 0)"))
            for term in terms
        )
    )


def _collect_tails(
    counts_df: DataFrame, group_cols: Sequence[str], tail_size: int
) -> DataFrame:
    """Collect each group's smallest and largest values, sorted. Spark applies the limit per task before shuffling."""
    ranked_dfs = (
        counts_df.withColumn(
            "place",
            row_number().over(Window.partitionBy(*group_cols).orderBy(sort_order)),
        )
        for sort_order in (asc("scaled"), desc("scaled"))
    )
    tails_df = union_by_name(
        ranked_df.filter(col("place") <= tail_size) for ranked_df in ranked_dfs
    )
    return tails_df.groupBy(*group_cols).agg(
        sort_array(collect_set(struct("scaled", "weight"))).alias("tails")
    )


def _trim_tail_bounds(num_stddevs: int) -> Column:
    """Compute the bounds after further passes. Uses a UDF, once per group, for arbitrary-precision integers."""

    def compute_bounds(
        sums: list[Decimal], tails: list[Row], passes: int
    ) -> tuple[int, int, int, bool]:
        n, total, *digits = map(int, sums)
        sum_squares = sum(digit * BASE**power for power, digit in enumerate(digits))
        values, weights = zip(*tails)
        has_gap = sum(weights) < n
        middle = len(values) // 2
        start, end = 0, len(values)
        while True:
            # Maximum allowed distance from the mean, scaled by n to match `total` (n times the mean).
            max_distance = isqrt(
                num_stddevs**2 * n * (n * sum_squares - total**2) // max(n - 1, 1)
            )
            low = max(values[start], -((max_distance - total) // n))
            high = min(values[end - 1], (total + max_distance) // n)
            if (low, high) == (values[start], values[end - 1]):
                return low, high, passes, True
            passes += 1
            if has_gap and (low > values[middle - 1] or high < values[middle]):
                return low, high, passes, False
            new_start = bisect_left(values, low)
            new_end = bisect_right(values, high)
            for value, weight in [*tails[start:new_start], *tails[new_end:end]]:
                n = n - weight
                total = total - weight * value
                sum_squares = sum_squares - weight * value**2
            start, end = new_start, new_end

    bounds_udf = udf(
        compute_bounds,
        "low long, high long, passes int, is_final boolean",
        useArrow=True,
    )
    return bounds_udf("sums", "tails", "passes")

"""Means, standard deviations and correlations."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from labstrata.operators.joins import join_group_aggregates

# Approximate number of variables along each side of a correlation matrix tile.
TILE_SIZE = 512


def describe_values(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's count, min, max, mean and sample standard deviation from value counts.

    Values have at most six decimal places and are summed exactly. Deviations from the mean are computed
    in a second pass, since a raw sum of squares loses precision for large values with low variance.
    """
    value, weight = col("value"), col("weight")
    total = F.sum(weight * value.cast("decimal(17, 6)")).cast("double")
    mean = greatest(F.min(value), least(F.max(value), total / F.sum(weight)))
    sum_squared_deviations = F.sum(weight * (value - col("mean")) ** 2)
    return (
        join_group_aggregates(
            counts, counts.groupBy(*group_cols).agg(mean.alias("mean")), group_cols
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(weight).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min("mean").alias("mean_value"),
            sqrt(try_divide(sum_squared_deviations, F.sum(weight) - 1)).alias(
                "sd_value"
            ),
        )
    )


def correlation_matrix(
    df: DataFrame, num_variables: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute Pearson correlations of a sparse matrix given as (`subject`, `variable`, `level`) rows.

    Returns variable pairs `a` < `b`, the number of `subjects` that have both, and the `correlation`
    over those subjects, which is null if either variable is constant among them. This is a tiled
    sparse matrix product: only co-occurring entries are multiplied, and the products feed directly
    into partial aggregates without being stored or shuffled. `num_variables` determines the tiling,
    which limits a row to about 2 * `tile_size` entries however many variables a subject has.
    """
    num_blocks = max(ceil(num_variables / tile_size), 1)
    block_id = pmod(F.hash("variable"), lit(num_blocks)).alias("block")
    entries = collect_list(struct("variable", "level")).alias("cells")
    blocks = df.groupBy("subject", block_id).agg(entries).drop("block")
    if num_blocks == 1:
        tiles = blocks.withColumn("other_cells", col("cells"))
    else:
        tiles = blocks.join(blocks.toDF("subject", "other_cells"), "subject").hint(
            "rebalance"
        )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        tiles.select(inline("cells").alias("a", "x"), "other_cells")
        .select("a", "x", inline("other_cells").alias("b", "y"))
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(
            count("*").alias("subjects"),
            when(has_variance, pearson).alias("correlation"),
        )
    )

"""Find frequent values (heavy hitters) using fixed-size, mergeable sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Per-partition sketches are first merged into this many groups, so no single task receives them all.
MERGE_GROUPS = 256

# This many counters per 1 / min_share keeps the estimation error below a tenth of min_share.
COUNTERS_PER_VALUE = 40


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values in each string column that occur in at least `min_share` of rows, in one scan.

    Every such value is returned, and none with a frequency below 0.8 * `min_share`. Only sketches
    are shuffled, regardless of column cardinality.
    """
    num_counters = lit(ceil(COUNTERS_PER_VALUE / min_share))
    partial_sketches_df = df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        count("*").alias("total_rows"),
        *(
            call_function("approx_top_k_accumulate", col(name), num_counters).alias(
                name
            )
            for name in columns
        ),
    )
    # Unlike a global aggregate, grouping by a constant yields no row for empty input, avoiding an empty sketch.
    merged_df = partial_sketches_df.groupBy(lit(True)).agg(
        F.sum("total_rows").alias("total_rows"),
        *(
            call_function("approx_top_k_combine", col(name), num_counters).alias(name)
            for name in columns
        ),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("summary"), lit(ceil(2 / min_share))
    )
    return (
        merged_df.unpivot("total_rows", list(columns), "column_name", "summary")
        .select(
            "column_name",
            inline(top_k).alias("frequent_value", "estimated_rows"),
            "total_rows",
        )
        .dropna(subset="frequent_value")
        .filter(col("estimated_rows") >= 0.9 * min_share * col("total_rows"))
    )

"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from labstrata.operators.ranking import with_cumulative_weights

# The leading bits of the hash split each stratum into 4,096 evenly sized buckets.
BUCKET_BITS = 12


def mark_stratified_sample(
    df: DataFrame,
    key_col: str,
    strata_cols: Sequence[str],
    fraction: Fraction,
    seed: int,
) -> DataFrame:
    """Add `stratum_size` and a `sampled` flag that is true for `fraction` of each stratum, rounded up.

    Rows are selected in order of a seeded hash of their unique key, so the sample is independent
    of input order and partitioning.
    """
    key_hash = xxhash64(lit(seed), key_col)
    ranked_df = with_cumulative_weights(
        df,
        strata_cols,
        [key_hash, col(key_col)],
        shiftright(key_hash, 64 - BUCKET_BITS),
        lit(1),
    )
    is_sampled = (col("position") - 1) * fraction.denominator < col(
        "total"
    ) * fraction.numerator
    return ranked_df.select(
        *df.columns, col("total").alias("stratum_size"), is_sampled.alias("sampled")
    )

"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from labstrata.functions.hashing import fingerprint
from labstrata.operators.joins import join_skewed
from labstrata.sources.scratch import materialize


def max_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return the maximum `order_cols` tuple for each key, along with any `aggregates`.

    Columns are compared lexicographically, with nulls lowest. Unlike a window over the key, an
    aggregate reduces hot keys map-side, before the shuffle.
    """
    max_df = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols)).alias("_row"), *aggregates
    )
    return max_df.select(*key_cols, "_row.*", *max_df.drop(*key_cols, "_row").columns)


def keep_latest_versions(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return all rows with the latest version of their key. `version_col` must not contain nulls.

    Few keys have multiple versions. They are identified from fingerprints alone, so full rows are
    shuffled only if there are too many such keys to broadcast.
    """
    digest = fingerprint(*key_cols)
    df = df.withColumns(digest)
    updated_keys_df = materialize(
        df.groupBy(*digest)
        .agg(F.min(version_col).alias("_first"), F.max(version_col).alias("_last"))
        .filter(col("_first") < col("_last"))
        .drop("_first")
    )
    is_latest = col(version_col) == coalesce("_last", version_col)
    return (
        join_skewed(df, updated_keys_df, list(digest), "left")
        .filter(is_latest)
        .drop(*digest, "_last")
    )


def drop_existing_keys(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is in `existing_df`, using null-safe equality. Expects one row per key in `df`.

    Only fingerprints are shuffled for `existing_df`, which is usually much larger. They are never
    broadcast, as they can take far more space than their compressed source files.
    """
    digest = fingerprint(*key_cols)
    existing_keys_df = (
        existing_df.withColumns(digest)
        .select(*digest, lit(True).alias("_seen"))
        .hint("merge")
    )
    # An anti join would be pushed below the upstream deduplication, where hot keys would skew it.
    joined_df = df.withColumns(digest).join(existing_keys_df, list(digest), "left")
    return joined_df.filter(col("_seen").isNull()).drop(*digest, "_seen")

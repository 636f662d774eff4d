"""Detect hot keys and mitigate shuffle skew with salting."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

# An average shuffle partition is divided into this many slots. A key is hot if it needs more than one.
SLOTS_PER_PARTITION = 16

ROWS_PER_SORT = 500_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys on the skewed side of a join.

    Attributes:
        key: the join key columns.
        salts: maps each hot key's hash to its number of salts, one per slot it fills. The number
            of hot keys is bounded by the number of slots, regardless of table size.
    """

    key: Sequence[str]
    salts: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample. A missed key affects join performance, not correctness."""
        num_slots = SLOTS_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        top_counts = (
            df.sample(SAMPLE_FRACTION, seed=0)
            .select(_key_hash(key_cols).alias("hash"))
            .rollup("hash")
            .count()
            .orderBy(desc("count"))
            .take(num_slots + 1)
        )
        counts_by_hash = dict(top_counts)
        slot_size = max(counts_by_hash.pop(None, 0) / num_slots, MIN_SAMPLED_ROWS)
        salt_counts = {
            key_hash: ceil(count / slot_size)
            for key_hash, count in counts_by_hash.items()
            if count > slot_size
        }
        return cls(key_cols, salt_counts)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key. Never null."""
        return _key_hash(self.key).isin(list(self.salts))

    def spread(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Salt the skewed side by assigning each row one of its key's salts in `salt_col`.

        Hashing in the partition ID distributes exact duplicates too. Unlike a random salt, this
        lets a retried task send each row to the same partition as before.
        """
        salt = pmod(F.hash(spark_partition_id(), "*"), "_salts")
        return self._with_salt(df, salt_col, coalesce(salt, lit(0)))

    def copy(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row on the other side of the join once per salt of its key."""
        max_salt = coalesce("_salts", lit(1)) - 1
        return self._with_salt(df, salt_col, explode(sequence(lit(0), max_salt)))

    def _with_salt(self, df: DataFrame, salt_col: str, salt: Column) -> DataFrame:
        salts_table = pa.table(
            {"_hash": list(self.salts), "_salts": list(self.salts.values())}
        )
        hot_keys_df = broadcast(df.sparkSession.createDataFrame(salts_table))
        joined_df = df.join(hot_keys_df, _key_hash(self.key) == col("_hash"), "left")
        return joined_df.withColumn(salt_col, salt).drop("_hash", "_salts")


def split_for_sort_aggregation(
    df: DataFrame, key_cols: Sequence[str]
) -> list[DataFrame]:
    """Split `df` into DataFrames with disjoint keys for separate sort-based aggregation.

    Spark sorts a whole file split for map-side aggregation, which barely reduces keys with few rows.
    Those rows are therefore repartitioned first, with a partition count scaled to the row count. Only
    hot keys are left in place, since they benefit from map-side aggregation.
    """
    hot_keys = HotKeys.of(df, key_cols)
    num_partitions = max(
        ceil(df.count() / ROWS_PER_SORT),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if not hot_keys.salts:
        return [df.repartition(num_partitions, *key_cols)]
    return [
        df.filter(~hot_keys.is_hot()).repartition(num_partitions, *key_cols),
        df.filter(hot_keys.is_hot()),
    ]


def _key_hash(key_cols: Sequence[str]) -> Column:
    """Hash the key columns as strings, so the hash is the same across integer types of different widths."""
    return xxhash64(*(col(name).cast("string") for name in key_cols))

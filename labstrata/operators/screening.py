"""Bloom filters for pre-filtering rows by key without a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from labstrata.functions.hashing import single_bit_mask
from labstrata.sources.scratch import release_materialized, materialize

KEYS_PER_WORD = 6
MAX_WORDS = 1 << 21


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored as a broadcast table of `size` 64-bit words.

    Matching is null-safe and has no false negatives. The false positive rate is a few percent, and
    rises once the filter reaches its maximum size, so an exact check must follow.
    """

    key: Sequence[Column | str]
    words: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[Column | str]) -> "KeyFilter":
        """Build a filter from the keys in `rows`. Scans the input twice."""
        return cls._of_hashes(rows.select(xxhash64(*key).alias("_key_hash")), key)

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Sequence[Column | str]) -> "KeyFilter":
        """Build a filter from the duplicate keys in `rows`. Only key hashes are shuffled."""
        counts_df = rows.groupBy(xxhash64(*key).alias("_key_hash")).count()
        hashes_df = materialize(counts_df.filter(col("count") > 1).drop("count"))
        duplicates_filter = cls._of_hashes(hashes_df, key)
        release_materialized(hashes_df)
        return duplicates_filter

    @classmethod
    def _of_hashes(
        cls, hashes_df: DataFrame, key: Sequence[Column | str]
    ) -> "KeyFilter":
        num_words = min(hashes_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        words_df = hashes_df.groupBy(pmod("_key_hash", num_words).alias("_word")).agg(
            bit_or(_key_bitmask()).alias("_bits")
        )
        return cls(key, materialize(words_df), num_words)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches."""
        hashed_df = rows.withColumn("_key_hash", xxhash64(*self.key))
        joined_df = hashed_df.join(
            broadcast(self.words), pmod("_key_hash", self.size) == col("_word"), "left"
        )
        might_match = (
            coalesce("_bits", lit(0)).bitwiseAND(_key_bitmask()) == _key_bitmask()
        )
        temp_cols = ("_key_hash", "_word", "_bits")
        return joined_df.filter(might_match).drop(*temp_cols), joined_df.filter(
            ~might_match
        ).drop(*temp_cols)

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.split(rows)[0]


def _key_bitmask() -> Column:
    first_bit, second_bit, third_bit = (
        single_bit_mask(shiftright("_key_hash", shift)) for shift in (46, 52, 58)
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)

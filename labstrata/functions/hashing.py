"""Compact hashes for wide keys."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, isnull, lit, xxhash64


def fingerprint(*key_cols: Column | str) -> dict[str, Column]:
    """Return a 128-bit hash of the key as two named columns that are cheap to shuffle, sort and join on.

    The probability of any collision among a trillion keys is about 1e-15. Spark's hash functions
    skip nulls, so null flags are hashed too, making null distinct from every value.
    """
    null_flags = [isnull(column) for column in key_cols]
    return {
        f"_fingerprint_{seed}": xxhash64(lit(seed), *key_cols, *null_flags)
        for seed in range(2)
    }


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )

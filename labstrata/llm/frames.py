"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from labstrata.functions.hashing import fingerprint
from labstrata.operators.joins import fits_broadcast
from labstrata.sources.scratch import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The two halves of a 128-bit hash used as a surrogate for a wide key.
HASH_KEY_COLUMNS = ("key_high", "key_low")

# Word spans as zero-based, half-open [start, end) intervals.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def settle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its upstream shuffle files.

    This limits a multi-step job's disk usage to that of its largest step, and losing an executor
    requires recomputing at most one step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def with_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Add a hint to the materialized right side of a join: broadcast if small, otherwise sort-merge.

    A sort-merge join reshuffles both sides, so adaptive query execution can split skewed keys
    across tasks. The hint also keeps Spark from broadcasting an exploded left side, whose size
    it underestimates.
    """
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df.hint("merge")
    )


def hash_key_columns(*cols: Column | str) -> list[Column]:
    """Return a null-safe hash of the given columns, aliased as HASH_KEY_COLUMNS."""
    return [
        half.alias(name)
        for name, half in zip(HASH_KEY_COLUMNS, fingerprint(*cols).values())
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_hash_key(
    df: DataFrame,
    key_cols: Sequence[Column | str],
    lookup_df: DataFrame,
    how: str = "left",
    once: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table that has one row per `hash_key_columns(*key_cols)`.

    If `once` is true, deduplicate `df` on the join key first.
    """
    join_keys = [unique_column_name(df, name) for name in HASH_KEY_COLUMNS]
    keyed_df = df.withColumns(dict(zip(join_keys, hash_key_columns(*key_cols))))
    right_df = with_join_hint(
        settle(lookup_df).withColumnsRenamed(dict(zip(HASH_KEY_COLUMNS, join_keys)))
    )
    return (
        (keyed_df.dropDuplicates(join_keys) if once else keyed_df)
        .join(right_df, join_keys, how)
        .drop(*join_keys)
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.fieldNames()
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if per-element lambdas reference it."""
    return transform(array(value), func)[0]


def merge_spans(spans: Column) -> Column:
    """Sort a SPANS_TYPE array and merge overlapping or adjacent spans."""

    def merge(boundaries: Column) -> Column:
        starts = boundaries["starts"]
        ends = boundaries["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts, merged_ends, lambda start, end: F.struct(start, end)
        ).cast(SPANS_TYPE)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(F.struct(starts.alias("starts"), ends.alias("ends")), merge)


def count_span_words(spans: Column) -> Column:
    """Count the words covered by a SPANS_TYPE array. The spans must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` set."""
    return call_function("shiftleft", lit(1).cast("long"), position)


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, max_rows: int, rate: Column | None = None
) -> DataFrame:
    """Sample at most `max_rows` distinct rows by hash. By default, keep all if `df` is within the limit.

    Args:
        rate: per-row sampling probability, for weighted sampling.
    """
    if rate is None:
        rate = lit(max_rows / max(df.count(), 1))
    sampled_df = df.withColumn("priority", uniform(*df.columns) / rate).filter(
        col("priority") < 1
    )
    return sampled_df.distinct().orderBy("priority").limit(max_rows).drop("priority")

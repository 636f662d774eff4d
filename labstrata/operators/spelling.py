"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    left,
    length,
    lit,
    right,
    sequence,
    substr,
    xxhash64,
)

from labstrata.functions.hashing import fingerprint
from labstrata.operators.components import build_edges_by_shared_key
from labstrata.operators.joins import join_group_aggregates
from labstrata.sources.scratch import materialize


def build_one_edit_edges(texts_df: DataFrame) -> DataFrame:
    """Build edges connecting nodes whose strings differ by one insertion, deletion or substitution.

    `texts_df` has a short `node` ID for each distinct `text`. Each string is split at every position
    into a prefix and a suffix, with a gap of zero or one character. Two strings share a split if and
    only if they differ solely within that gap. Only the splits' fingerprints are shuffled.
    """
    text = col("text")
    position = col("at")
    gap = col("gap")
    split_fingerprint = fingerprint("head", "tail")
    splits_df = (
        _filter_match_candidates(texts_df)
        .withColumn("at", explode(sequence(lit(0), length(text))))
        .withColumn("gap", explode(lit([0, 1])))
        .withColumns(
            {"head": left(text, position), "tail": substr(text, position + gap + 1)}
        )
        .withColumns(split_fingerprint)
    )
    return build_edges_by_shared_key(
        materialize(splits_df.select("node", *split_fingerprint)),
        list(split_fingerprint),
    )


def _filter_match_candidates(texts_df: DataFrame) -> DataFrame:
    """Keep strings that share their first or last half with another string of similar length.

    A single edit leaves one half intact, so the halves serve as blocking keys. This avoids splitting
    the remaining strings, which is quadratic in string length.
    """
    shorter_length = explode(array(length("text") - 1, length("text")))
    half_length = (col("shorter") / 2).cast("int")
    blocking_keys = array(
        *(
            xxhash64("shorter", substring_fn("text", half_length))
            for substring_fn in (left, right)
        )
    )
    keys_df = texts_df.withColumn("shorter", shorter_length).select(
        "node", explode(blocking_keys).alias("half")
    )
    shared_keys_df = keys_df.distinct().groupBy("half").count().filter(col("count") > 1)
    return texts_df.join(
        join_group_aggregates(keys_df, shared_keys_df, ["half"], "left_semi"),
        "node",
        "left_semi",
    )

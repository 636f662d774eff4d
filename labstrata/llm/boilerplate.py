"""Remove boilerplate lines that appear on many sites, such as cookie notices and share buttons.

Each line is scored by its number of distinct sites, regardless of repeats within a site. HyperLogLog
sketches estimate this count in fixed memory per line; only lines whose estimate is within the error
margin of the threshold are counted exactly. Only native Spark expressions are used.
"""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from labstrata.llm.frames import (
    HASH_KEY_COLUMNS,
    with_join_hint,
    join_on_hash_key,
    hash_key_columns,
    let,
    settle,
    unique_column_name,
    expand_struct,
)

MIN_SITES = 10
SKETCH_BITS = 10

# An estimate is trusted if it is at least this many standard errors from the threshold.
STANDARD_ERRORS = 6


def find_boilerplate_lines(
    documents: DataFrame,
    site_column: str = "source",
    text_column: str = "text",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return the hash of each line found on at least `min_sites` sites, with `sites` and `is_exact`.

    Lines are trimmed before comparison, and blank lines are ignored. Documents with a null site
    are not counted.
    """
    occurrences = _lines(
        documents.filter(col(site_column).isNotNull()),
        text_column,
        xxhash64(site_column).alias("site"),
    )
    margin = ceil(min_sites * STANDARD_ERRORS * 1.04 / sqrt(1 << sketch_bits))
    site_count = col("sites")
    estimates = settle(
        occurrences.groupBy(*HASH_KEY_COLUMNS)
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"))
        .filter(site_count >= min_sites - margin)
    )
    is_confident = site_count >= min_sites + margin
    borderline = estimates.filter(~is_confident).select(*HASH_KEY_COLUMNS)
    # collect_set is safe here: a borderline line has about `min_sites` sites, however often it occurs.
    exact_counts = (
        occurrences.join(
            with_join_hint(borderline), list(HASH_KEY_COLUMNS), "left_semi"
        )
        .groupBy(*HASH_KEY_COLUMNS)
        .agg(size(collect_set("site")).cast("long").alias("sites"))
        .filter(site_count >= min_sites)
    )
    approx_counts = estimates.filter(is_confident).withColumn("is_exact", lit(False))
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", lit(True)))


def remove_boilerplate(
    documents: DataFrame,
    id_column: str = "doc_id",
    site_column: str = "source",
    text_column: str = "text",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove the lines found by `find_boilerplate_lines`; add `n_lines` (before removal) and `n_removed`.

    The remaining lines keep their order and whitespace. All rows are returned, including duplicates
    and rows with a null id or site, which are cleaned like any other. A null text stays null and has
    zero lines; a text containing only boilerplate becomes empty.
    """
    boilerplate = settle(
        find_boilerplate_lines(
            documents, site_column, text_column, min_sites, sketch_bits
        ).select(*HASH_KEY_COLUMNS)
    )
    positions_column = unique_column_name(documents, "positions")
    # The id is in the key only to avoid skew: it distributes copies of the same text across tasks.
    document_key = struct(*hash_key_columns(id_column, text_column)).alias("document")
    positions = (
        _lines(documents, text_column, document_key)
        .join(with_join_hint(boilerplate), list(HASH_KEY_COLUMNS), "left_semi")
        .groupBy(*(col("document")[name].alias(name) for name in HASH_KEY_COLUMNS))
        .agg(collect_set("position").alias(positions_column))
    )
    removed_positions = coalesce(positions_column, array().cast("array<int>"))

    def remove_lines(lines: Column) -> Column:
        kept_positions = array_except(
            transform(lines, lambda _, position: position), removed_positions
        )
        return struct(
            array_join(
                transform(kept_positions, lambda position: lines[position]), "\n"
            ).alias(text_column),
            zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
            array_size(removed_positions).cast("long").alias("n_removed"),
        )

    joined = join_on_hash_key(documents, [id_column, text_column], positions)
    return expand_struct(joined, let(split(text_column, "\n"), remove_lines)).drop(
        positions_column
    )


def _lines(documents: DataFrame, text_column: str, label: Column) -> DataFrame:
    """Explode texts into one row per non-blank line, with `label`, `position` and the line's hash."""
    lines = documents.select(
        label, posexplode(split(text_column, "\n")).alias("position", "line")
    )
    trimmed_line = btrim("line", lit(" \t\r\f\v"))
    return (
        lines.filter(trimmed_line != "")
        .select("*", *hash_key_columns(trimmed_line))
        .drop("line")
    )

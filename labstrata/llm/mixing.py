"""Mix sources to target weights using Poisson sampling with replacement.

Each document's copy count follows a Poisson distribution whose mean is its source's sampling rate. The
count is derived from the document's hash, so sampling never has to collect, sort or enumerate a source,
and task retries are deterministic.
"""

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from labstrata.llm.frames import (
    join_on_hash_key,
    hash_key_columns,
    let,
    settle,
    unique_column_name,
    uniform,
)

# A source's default weight is its size raised to this power, which upsamples small sources.
SIZE_EXPONENT = 0.5

# Beyond this many standard deviations, the tail probability is below the resolution of a 53-bit random value.
TAIL_DEVIATIONS = 12

# A document's copies are generated in blocks of this size so they can be spread across tasks.
COPIES_PER_BLOCK = 1000


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return each `source` with its `size`, target `share` of the mixture, and required sampling `rate`.

    Args:
        weights: relative weight of each source. The key None matches a null source, and unlisted sources
            get weight 0. The weights of missing or zero-size sources are redistributed to the others.
        epochs: expected size of the mixture, as a multiple of the input size.
        size: size of each document, such as its token count. Defaults to 1. Null is treated as 0.
    """
    if not all(
        isfinite(value) and value >= 0 for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    doc_size = lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0))
    source_sizes = settle(
        documents.groupBy(col(source).alias("source")).agg(
            F.sum(doc_size).alias("size")
        )
    )
    weight = when(col("size") > 0, _source_weight(weights)).otherwise(0.0)
    total_size, total_weight = source_sizes.agg(F.sum("size"), F.sum(weight)).first()
    rate = try_divide(col("share") * epochs * (total_size or 0.0), "size")
    return source_sizes.withColumn("share", weight / (total_weight or 1.0)).withColumn(
        "rate", zeroifnull(rate)
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    id_column: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
    seed: int = 0,
    text: str = "text",
) -> DataFrame:
    """Resample documents at the rates from `compute_sampling_rates` and return them in shuffled order.

    Adds `copy`, the zero-based copy index, and `shuffle_key`, by which the result is globally sorted.
    Both depend only on the seed, source and id (or text, if the id is null). Rows that match on these
    values get the same number of copies, and their copies with the same index are adjacent.
    A null source is treated as its own source, and null or empty texts are sampled like any other.
    """
    rates = compute_sampling_rates(documents, weights, epochs, source, size).filter(
        col("rate") > 0
    )
    cdf_col, copies_col, block_col = (
        unique_column_name(documents, name)
        for name in ("distribution", "copies", "block")
    )
    sampling_key = [
        lit(seed),
        col(id_column),
        col(source),
        when(isnull(id_column), col(text)),
    ]
    random_value = uniform(*sampling_key)
    cdf_index = let(
        random_value,
        lambda u: F.size(F.filter(col(cdf_col)["cumulative"], lambda prob: prob <= u)),
    )
    blocks = (
        join_on_hash_key(
            documents, [source], _build_poisson_cdf_tables(rates, cdf_col), "inner"
        )
        .withColumn(copies_col, col(cdf_col)["least"] + cdf_index)
        .drop(cdf_col)
        .filter(col(copies_col) > 0)
        .withColumn(
            block_col,
            explode(sequence(lit(0), col(copies_col) - 1, lit(COPIES_PER_BLOCK))),
        )
    )
    if not rates.filter(col("rate") > COPIES_PER_BLOCK).isEmpty():
        # An explicit partition count stops AQE from coalescing these small partitions before the explode.
        blocks = blocks.repartition(
            _get_num_shuffle_partitions(blocks), *sampling_key, block_col
        )
    last_copy = least(col(block_col) + COPIES_PER_BLOCK, col(copies_col)) - 1
    return _sort_by_shuffle_key(
        blocks.withColumn("copy", explode(sequence(block_col, last_copy)))
        .drop(copies_col, block_col)
        .withColumn("shuffle_key", xxhash64(*sampling_key, "copy"))
    )


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort rows globally by `shuffle_key`.

    The keys are uniformly distributed, so equal-width ranges give balanced partitions. `orderBy` would
    scan the whole corpus again to sample the range boundaries.
    """
    num_partitions = _get_num_shuffle_partitions(df)
    high_bits = shiftright("shuffle_key", 32) + (1 << 31)
    partition_id = shiftright(high_bits * num_partitions, 32).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _get_num_shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _source_weight(weights: Mapping[str | None, float] | None) -> Column:
    if weights is None:
        return F.pow("size", SIZE_EXPONENT)
    by_source = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_source)), lit(list(by_source.values()))
    ).cast("map<string, double>")
    mapped_weight = zeroifnull(try_element_at(weight_map, col("source").cast("string")))
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(mapped_weight)


def _build_poisson_cdf_tables(rates: DataFrame, output_col: str) -> DataFrame:
    """Build a truncated Poisson CDF (`cumulative`) for each source, starting at the count `least`.

    The PMF is accumulated in log space using p(k) / p(k - 1) = rate / k and then normalised, because
    the usual starting value exp(-rate) underflows to 0 for rates above 745.
    """
    rate = col("rate")
    count = col("count")
    min_count = col("least")
    half_width = TAIL_DEVIATIONS * (sqrt(rate) + 1)
    source_window = Window.partitionBy("source")
    cdf_window = source_window.orderBy("count")
    return (
        rates.withColumn("least", greatest(floor(rate - half_width), lit(0)))
        .withColumn("count", explode(sequence(min_count, ceil(rate + half_width))))
        .withColumn(
            "mass",
            exp(
                F.sum(when(count > min_count, log(rate / count)).otherwise(0.0)).over(
                    cdf_window
                )
            ),
        )
        .withColumn("mass", F.sum("mass").over(cdf_window))
        .withColumn("level", col("mass") / F.max("mass").over(source_window))
        .groupBy("source", "least")
        .agg(sort_array(collect_list("level")).alias("cumulative"))
        .select(
            *hash_key_columns("source"), struct("least", "cumulative").alias(output_col)
        )
    )

"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing.

Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index hashing", TPAMI 2014.

Codes are split into m segments and indexed by each. A code within distance m * (r + 1) - 1 of a query
differs from it by at most r bits in some segment. Each iteration therefore increases the radius r by one
and uses an equi-join to probe the segment values exactly r bits from the query's. A query is complete
once its k-th verified distance falls within the range searched exhaustively so far.
"""

from functools import reduce
from itertools import count
from math import ceil, log2
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    forall,
    get,
    inline,
    inline_outer,
    isnan,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from labstrata.llm.frames import with_join_hint, settle, single_bit_mask
from labstrata.operators.shapes import union_by_name

WORD_BITS = 64

# A lookup may require network I/O, whereas verifying a candidate takes a few instructions, so segments
# are kept narrow enough for a lookup to return at least this many codes on average.
CODES_PER_LOOKUP = 16


class _Segment(NamedTuple):
    """The bit range [`low`, `high`) within one 64-bit word of a code."""

    word: int
    low: int
    high: int

    def of(self, code_col: str) -> Column:
        return shiftrightunsigned(col(code_col)[self.word], self.low).bitwiseAND(
            (1 << self.width) - 1
        )

    @property
    def width(self) -> int:
        return self.high - self.low


def encode_sign_bits(vector: Column | str, bits: int) -> Column:
    """Pack the signs of the first `bits` elements into 64-bit words; return null for a null or empty vector.

    Positive values encode as 1. Everything else, including null, NaN and missing elements, encodes as 0.
    """

    def encode_bit(value: Column, position: Column) -> Column:
        return when((value > 0) & ~isnan(value), single_bit_mask(position)).otherwise(0)

    def pack_word(start: int) -> Column:
        masks = transform(
            F.slice(vector, start + 1, min(WORD_BITS, bits - start)), encode_bit
        )
        return aggregate(
            masks, lit(0).cast("long"), lambda acc, mask: acc.bitwiseOR(mask)
        )

    return when(
        array_size(vector) > 0, array(*map(pack_word, range(0, bits, WORD_BITS)))
    )


def find_nearest_codes(
    queries: DataFrame, items: DataFrame, k: int, bits: int = WORD_BITS
) -> DataFrame:
    """Return each query's k nearest items as `query_id`, `rank` (one-based), `neighbor_id` and `distance`.

    Both inputs need an `id` and a `code` of `bits` bits, packed as by `encode_sign_bits`. Results match
    a brute-force search, with ties broken by the smaller id. A query that is also an item matches
    itself, and all items are returned if there are fewer than k. Rows with a null id, or a code that is
    null or the wrong length, are ignored. Duplicate rows are dropped.
    """
    if k < 1 or bits < 1:
        raise ValueError("k and bits must be positive")
    queries = settle(_filter_valid_codes(queries, bits))
    # Among items with the same code, only the k smallest ids can appear in the results.
    eligible_items = _top_k_per_group(
        _filter_valid_codes(items, bits), "code", ["id"], k
    )
    codes = settle(eligible_items.groupBy("code").agg(collect_list("id").alias("ids")))
    n_codes, n_items = codes.agg(F.count("*"), zeroifnull(F.sum(size("ids")))).first()
    k = max(1, min(k, n_items))
    segments = _plan_segments(bits, n_codes)
    index = with_join_hint(
        settle(_explode_segments(codes, "code", segments).drop("width"))
    )

    empty_neighbors = array().cast(
        f"array<struct<distance: int, id: {dict(items.dtypes)['id']}>>"
    )
    pending = (
        queries.select(col("code").alias("query"))
        .distinct()
        .withColumn("best", empty_neighbors)
    )
    completed = []
    for radius in count():
        updated = settle(_search_at_radius(radius, pending, index, segments, k))
        is_complete = _kth_distance(k, bits) < len(segments) * (radius + 1)
        completed.append(updated.filter(is_complete))
        pending = updated.filter(~is_complete)
        if not n_items or pending.isEmpty():
            break
    results = with_join_hint(
        union_by_name(completed).withColumnRenamed("query", "code")
    )
    return (
        queries.join(results, "code")
        .select(col("id").alias("query_id"), posexplode("best"))
        .select(
            "query_id",
            (col("pos") + 1).alias("rank"),
            col("col.id").alias("neighbor_id"),
            "col.distance",
        )
    )


def _search_at_radius(
    radius: int, pending: DataFrame, index: DataFrame, segments: list[_Segment], k: int
) -> DataFrame:
    """Update each query's `best` neighbours with codes whose closest segment is exactly `radius` bits away."""
    bits = sum(segment.width for segment in segments)
    probes = _explode_segments(
        pending.select("query", _kth_distance(k, bits).alias("bound")),
        "query",
        segments,
    )
    # Lower bound on the distance of a code first matched in this segment, used to prune probes.
    min_distance = radius * len(segments) + col("segment")
    probes = probes.filter((col("width") >= radius) & (min_distance <= col("bound")))
    probes = probes.withColumn("flipped", lit(-1))
    for remaining in range(radius, 0, -1):
        probes = probes.withColumn(
            "flipped", explode(sequence(col("flipped") + 1, col("width") - remaining))
        )
        probes = probes.withColumn(
            "value", col("value").bitwiseXOR(single_bit_mask(col("flipped")))
        )

    segment_distances = [
        bit_count(segment.of("query").bitwiseXOR(segment.of("code")))
        for segment in segments
    ]
    distance = reduce(add, segment_distances)
    # A code can match once per segment. Deduplicate by keeping only the first minimum-distance segment.
    match_ranks = [
        segment_distance * len(segments) + i
        for i, segment_distance in enumerate(segment_distances)
    ]
    is_first_match = reduce(least, match_ranks) == min_distance
    candidates = (
        probes.join(index, ["segment", "value"])
        .filter(is_first_match & (distance <= col("bound")))
        .select("query", distance.alias("distance"), explode("ids").alias("id"))
    )
    current_neighbors = pending.select("query", inline_outer("best"))
    neighbor = when(col("id").isNotNull(), struct("distance", "id"))
    top_k = _top_k_per_group(
        current_neighbors.unionByName(candidates),
        "query",
        [asc_nulls_last("distance"), "id"],
        k,
    )
    return top_k.groupBy("query").agg(sort_array(collect_list(neighbor)).alias("best"))


def _filter_valid_codes(df: DataFrame, bits: int) -> DataFrame:
    n_words = ceil(bits / WORD_BITS)
    is_valid_code = (array_size("code") == n_words) & forall(
        "code", lambda word: word.isNotNull()
    )
    return (
        df.select("id", "code").filter(col("id").isNotNull() & is_valid_code).distinct()
    )


def _top_k_per_group(
    df: DataFrame, group_col: str, order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the top k rows per group. Spark applies the limit within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def _kth_distance(k: int, bits: int) -> Column:
    return coalesce(get("best", k - 1)["distance"], lit(bits))


def _plan_segments(bits: int, n_codes: int) -> list[_Segment]:
    max_width = log2(max(n_codes / CODES_PER_LOOKUP, 4))
    segments = []
    for word, start in enumerate(range(0, bits, WORD_BITS)):
        width = min(WORD_BITS, bits - start)
        n_segments = ceil(width / max_width)
        segments += [
            _Segment(word, width * i // n_segments, width * (i + 1) // n_segments)
            for i in range(n_segments)
        ]
    return segments


def _explode_segments(
    df: DataFrame, code_col: str, segments: list[_Segment]
) -> DataFrame:
    """Explode each code into one row per segment, adding its `segment` index, `width` and `value`."""
    entries = (
        struct(
            lit(i).alias("segment"),
            lit(segment.width).alias("width"),
            segment.of(code_col).alias("value"),
        )
        for i, segment in enumerate(segments)
    )
    return df.select("*", inline(array(*entries)))

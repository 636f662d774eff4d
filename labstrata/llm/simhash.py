"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002.
Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", WWW 2007.

Matching shuffles only distinct fingerprints, so exact duplicates add no extra cost.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    getbit,
    isnull,
    lit,
    sequence,
    struct,
)

from labstrata.llm.frames import (
    HASH_KEY_COLUMNS,
    with_join_hint,
    join_on_hash_key,
    hash_key_columns,
    settle,
    single_bit_mask,
)
from labstrata.llm.words import (
    LOWERCASE_TABLE,
    TokenizedTexts,
    expand_group_indices,
    map_texts,
    sizes_to_offsets,
    slice_by_size,
)
from labstrata.operators.components import connected_components
from labstrata.operators.shapes import union_by_name

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Candidate pairs must match on this many blocks. At a distance of 3, this gives 20 keys of about 32
# bits, enough to separate unrelated fingerprints in a corpus of tens of billions.
SHARED_BLOCKS = 3

# Maximum bucket size for pairwise comparison. Larger buckets are split further.
MAX_BUCKET = 1024


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hashes of more than half of the word shingles, counting
    duplicates and lowercasing A-Z. A text shorter than `shingle_words` forms a single shingle.
    Null texts and texts with no words return 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, its `fingerprint`, and the minimum id in its group as `component_id`.

    Groups are the connected components formed by linking fingerprints that differ in at most
    `max_distance` bits, so null and empty texts share a group. Duplicate rows are preserved. Rows with
    a null id are grouped normally, and `component_id` is null only if every id in the group is null.
    """
    fingerprints = settle(
        documents.select(
            col(id_column).alias("id"), simhash(text, shingle_words).alias("node")
        )
    )
    members = settle(_with_components(fingerprints, max_distance))
    component_ids = settle(
        members.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    return members.join(with_join_hint(component_ids), "component").select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`: the one with the lowest id, nulls last.

    Ties between different texts with the same id are broken by hash, and duplicate rows are kept once.
    """
    node = simhash(text, shingle_words).alias("node")
    fingerprints = settle(
        documents.select(
            col(id_column).alias("id"), node, *hash_key_columns(id_column, text)
        )
    )
    canonical_keys = (
        _with_components(fingerprints, max_distance)
        .groupBy("component")
        .agg(F.min(struct(isnull("id"), "id", *HASH_KEY_COLUMNS)).alias("keeper"))
        .select(*(f"keeper.{name}" for name in HASH_KEY_COLUMNS))
    )
    return join_on_hash_key(
        documents, [id_column, text], canonical_keys, "left_semi", once=True
    )


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Build edges (`a`, `b`) with the same connected components as linking all `node` pairs within `max_distance`.

    The bits are split into more than `max_distance` blocks, so a near-duplicate pair must match on
    some blocks and share a bucket. Oversized buckets are split the same way on the remaining bits until
    they are small enough. No bucket is skipped, and a bucket of n fingerprints yields fewer than n edges.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            f"Buckets of {max_bucket} allow distances from 0 to {max_bucket.bit_length() - 1}"
        )
    entries = (
        nodes.select("node")
        .distinct()
        .withColumn("mask", explode(_block_masks(max_distance)))
    )
    edge_dfs = []
    while True:
        entries = entries.withColumn("block", col("node").bitwiseAND(col("mask")))
        shared_buckets = settle(
            entries.groupBy("mask", "block").count().filter(col("count") > 1)
        )
        candidates = settle(
            entries.join(with_join_hint(shared_buckets), ["mask", "block"])
        )
        is_oversized = col("count") > max_bucket
        buckets = (
            candidates.filter(~is_oversized)
            .groupBy("mask", "block")
            .agg(collect_list("node").alias("nodes"))
        )
        verify = partial(
            _verify_candidate_edges, max_distance=max_distance, budget=4 * max_bucket
        )
        edge_dfs.append(buckets.select("nodes").mapInArrow(verify, "a long, b long"))
        if shared_buckets.filter(is_oversized).isEmpty():
            return union_by_name(edge_dfs)
        refined_mask = explode(_refine_masks(col("mask"), max_distance + 1))
        entries = (
            candidates.filter(is_oversized)
            .select("node", refined_mask.alias("mask"))
            .distinct()
        )


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    components = settle(
        connected_components(build_fingerprint_edges(fingerprints, max_distance))
    )
    labelled = fingerprints.join(with_join_hint(components), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _block_masks(max_distance: int) -> Column:
    """Return a bitmask for every combination of SHARED_BLOCKS blocks."""
    num_blocks = max_distance + SHARED_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, SHARED_BLOCKS)], np.uint64
    )
    return lit(masks.view(np.int64).tolist()).cast("array<long>")


def _refine_masks(mask: Column, num_blocks: int) -> Column:
    """Split the mask's unset bits into `num_blocks` blocks and return one extended mask per block."""
    unset_bits = F.filter(
        sequence(lit(0), lit(BITS - 1)), lambda bit: getbit(mask, bit) == 0
    )

    def extend_mask(block: int) -> Column:
        bits = F.filter(unset_bits, lambda _, index: index % num_blocks == block)
        return aggregate(
            bits, mask, lambda acc, bit: acc.bitwiseOR(single_bit_mask(bit))
        )

    return array(*map(extend_mask, range(num_blocks)))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(texts, LOWERCASE_TABLE)
    nonempty_rows = np.flatnonzero(words.counts)
    shingle_counts = np.maximum(words.counts[nonempty_rows] - shingle_words + 1, 1)
    group_indices, positions = expand_group_indices(shingle_counts)
    starts = words.bounds[nonempty_rows][group_indices] + positions
    shingles = words.phrases(
        starts, starts + np.minimum(words.room[starts], shingle_words)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    offsets = sizes_to_offsets(shingle_counts)[:-1]
    for bit in range(BITS):
        set_counts = np.add.reduceat(hashes >> bit & 1, offsets)
        fingerprints[nonempty_rows] |= (2 * set_counts > shingle_counts).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _verify_candidate_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int, budget: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and emit an edge from each non-root node to its component root."""
    for batch in batches:
        for chunk in slice_by_size(batch["nodes"].value_lengths().to_numpy(), budget):
            buckets = batch["nodes"][chunk]
            nodes = buckets.flatten().to_numpy()
            sizes = buckets.value_lengths().to_numpy()
            roots = _find_component_roots(
                len(nodes),
                *_find_close_pairs(nodes.view(np.uint64), sizes, max_distance),
            )
            is_non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]}
            )


def _find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    left = np.arange(len(fingerprints))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, bucket_sizes.max(initial=0)):
        left = left[left + offset < bucket_ends[left]]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        pairs.append(np.stack([matches, matches + offset]))
    return np.concatenate(pairs, axis=1)


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each node's connected component, given edges (`left`, `right`)."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    return roots

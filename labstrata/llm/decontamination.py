"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

Wu and Manber, "A fast algorithm for multi-pattern searching", University of Arizona TR 94-17, 1994.

The patterns are shipped to the executors, so the corpus is scanned map-side and is never shuffled.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from labstrata.llm.frames import (
    SPANS_TYPE,
    merge_spans,
    settle,
    unique_column_name,
    expand_struct,
    count_span_words,
)
from labstrata.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    to_list_array,
    hash_to_buckets,
    expand_group_indices,
    map_texts,
    mix64,
    slice_by_size,
)

WINDOW_WORDS = 13
MIN_PERCENT = 5

# Bytes of benchmark text matched per pass over the corpus. The search tables are ten times this size.
SHARD_BYTES = 16 << 20

BLOCK_WORDS = 2
SHIFT_TABLE_BITS = 24

# The scan of a text chunk is vectorized, with one cursor per segment of this many words.
SCAN_SEGMENT_WORDS = 256

COMPARISON_BATCH_SIZE = 1 << 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate documents with their n-gram overlap with `benchmark`, which has columns `item_id` and `text`.

    A match is any `window_words` consecutive words of an item, or all words of a shorter item. A-Z is
    lowercased, and non-alphanumeric ASCII characters separate words. Adds these columns:

        n_words       the document's word count; 0 for a null text
        hits, n_hit   the spans of matched word positions, and the number of words in them
        items         the ids of the matched items, as sorted distinct strings
        contaminated  whether at least one word, and at least `min_percent` percent of the words, matched

    All rows are returned, including duplicates. An item without words matches nothing; one with a null
    id produces hits but isn't listed. A benchmark larger than `shard_bytes` is split into shards of
    about that size and searched in one pass per shard, with the same result.
    """
    items = benchmark.select(
        col("item_id").cast("string"), make_valid_utf8("text").alias("text")
    )
    items = settle(items.dropna(subset="text").distinct())
    num_shards = max(
        1, ceil((items.agg(F.sum(octet_length("text"))).first()[0] or 0) / shard_bytes)
    )
    matches_column = unique_column_name(documents, "found")
    matches = col(matches_column)
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        new_matches = _build_search_column(text_column, shard_items, window_words)
        if shard:
            documents = settle(documents)
            for field in ("hits", "items"):
                new_matches = new_matches.withField(
                    field, concat(new_matches[field], matches[field])
                )
        documents = documents.withColumn(matches_column, new_matches)
    hits = merge_spans(matches["hits"])
    item_ids = sort_array(array_distinct(array_compact(matches["items"])))
    n_hit = col("n_hit")
    return (
        expand_struct(
            documents, matches.withField("hits", hits).withField("items", item_ids)
        )
        .drop(matches_column)
        .withColumn("n_hit", count_span_words(col("hits")))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        )
    )


def _build_search_column(
    text_column: str, items: pa.Table, window_words: int
) -> Column:
    """Build the search column, with separate tables per pattern length so short items don't limit other shifts."""
    words = TokenizedTexts(items["text"], ALPHANUMERIC_TABLE)
    pattern_lengths = np.minimum(words.counts, window_words)[words.owners]
    is_window_start = words.room >= pattern_lengths
    tables = [
        WuManber(
            words, np.flatnonzero(is_window_start & (pattern_lengths == length)), length
        )
        for length in np.unique(pattern_lengths).tolist()
    ]
    search = partial(_search, tables=tables, item_ids=items["item_id"].combine_chunks())
    return map_texts(
        search, f"n_words long, hits {SPANS_TYPE}, items array<string>", text_column
    )


class WuManber:
    """Wu-Manber search tables for patterns of a single length, with words as the alphabet.

    Attributes:
        shifts: maps the hash of a block of words to the minimum distance from that block to the
            end of a match. It is 0 only for the suffix blocks of patterns.
        keys: each pattern's suffix block hash followed by its prefix block hash. Keys are sorted,
            so patterns are grouped by suffix bucket and then by prefix.
        starts, stops: each pattern's offsets in `data`. Windows that repeat in the items, such as a
            shared instruction, are deduplicated into one pattern and compared only once.
        items, bounds: pattern p occurs in `items[bounds[p]:bounds[p + 1]]`.
    """

    def __init__(self, words: TokenizedTexts, positions: np.ndarray, length: int):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.bits = min(SHIFT_TABLE_BITS, (16 * length * len(positions)).bit_length())
        hashes = words.hashes()
        max_shift = length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_hashes(hashes, positions + length - shift)] = shift
        keys = self._keys(hashes, positions)
        digests = _hash_windows(hashes, positions + length, length)
        order = np.lexsort((digests, keys))
        keys, positions = keys[order], positions[order]
        is_new_pattern = _differs_from_previous(
            words, positions, length, digests[order]
        )
        is_new_posting = is_new_pattern | (
            np.diff(words.owners[positions], prepend=-1) != 0
        )
        self.items = words.owners[positions[is_new_posting]]
        self.bounds = np.append(
            np.flatnonzero(is_new_pattern[is_new_posting]), len(self.items)
        )
        self.data = words.data
        self.keys = keys[is_new_pattern]
        positions = positions[is_new_pattern]
        self.starts = words.starts[positions]
        self.stops = words.starts[positions + length] - 1

    def _block_hashes(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash_to_buckets(_hash_windows(hashes, ends, self.block), self.bits)

    def _keys(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        suffix_hashes = self._block_hashes(hashes, positions + self.length)
        return suffix_hashes << self.bits | self._block_hashes(
            hashes, positions + self.block
        )

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the word positions where the shift table can't rule out the start of a pattern."""
        ends = np.arange(self.length, len(hashes) + 1, SCAN_SEGMENT_WORDS)
        limits = np.minimum(ends + SCAN_SEGMENT_WORDS, len(hashes) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self.shifts[self._block_hashes(hashes, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends) - self.length

    def occurrences(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, set[tuple[int, int]]]:
        """Return the starting word positions of all matches and the matching (text, item) index pairs."""
        positions = self.candidates(hashes)
        positions = positions[
            words.owners[positions] == words.owners[positions + self.length - 1]
        ]
        keys = self._keys(hashes, positions)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        match_positions, text_pattern_pairs = [], set()
        for batch in slice_by_size(bucket_sizes, COMPARISON_BATCH_SIZE):
            candidate, offset = expand_group_indices(bucket_sizes[batch])
            starts, pattern = (
                positions[batch][candidate],
                bucket_starts[batch][candidate] + offset,
            )
            comparisons = zip(
                words.phrases(starts, starts + self.length),
                self.starts[pattern],
                self.stops[pattern],
            )
            is_match = np.array(
                [
                    phrase == self.data[start:stop]
                    for phrase, start, stop in comparisons
                ],
                bool,
            )
            match_positions.append(starts[is_match])
            text_pattern_pairs.update(
                zip(words.owners[starts[is_match]].tolist(), pattern[is_match].tolist())
            )
        text_item_pairs = {
            (text, item)
            for text, pattern in text_pattern_pairs
            for item in self._items_with(pattern)
        }
        return np.concatenate(match_positions), text_item_pairs

    def _items_with(self, pattern: int) -> list[int]:
        return self.items[self.bounds[pattern] : self.bounds[pattern + 1]].tolist()


def _hash_windows(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of `length` words before each position in `ends`."""
    combined = np.zeros(len(ends), np.uint64)
    for offset in range(length, 0, -1):
        combined = mix64(combined + hashes[ends - offset])
    return combined


def _differs_from_previous(
    words: TokenizedTexts, positions: np.ndarray, length: int, digests: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that differ from the previous one. Text is compared only if digests match."""
    differs = np.ones(len(positions), bool)
    candidates = np.flatnonzero(digests[1:] == digests[:-1]) + 1
    for batch in np.array_split(
        candidates, len(candidates) // COMPARISON_BATCH_SIZE + 1
    ):
        current, previous = (
            words.phrases(starts, starts + length)
            for starts in (positions[batch], positions[batch - 1])
        )
        differs[batch] = [
            window != previous_window
            for window, previous_window in zip(current, previous)
        ]
    return differs


def _search(texts: pa.Array, tables: list[WuManber], item_ids: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    match_lengths = np.zeros(len(hashes), np.int32)
    text_item_pairs = set()
    for table in tables:
        positions, pairs = table.occurrences(words, hashes)
        match_lengths[positions] = np.maximum(match_lengths[positions], table.length)
        text_item_pairs |= pairs
    positions = np.flatnonzero(match_lengths)
    span_text_indices = words.owners[positions]
    starts = (positions - words.bounds[span_text_indices]).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [starts, starts + match_lengths[positions]], ["start", "end"]
    )
    text_indices, item_indices = (
        np.array(sorted(text_item_pairs), np.int64).reshape(-1, 2).T
    )
    fields = [
        words.counts,
        to_list_array(span_text_indices, spans, len(texts)),
        to_list_array(text_indices, item_ids.take(item_indices), len(texts)),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "hits", "items"])

"""Exact substring deduplication across documents, using seed-and-extend over winnowed anchors.

Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", SIGMOD 2003.

The anchor of each window of `min_words` words is its n-gram of `anchor_words` words with the minimum
hash. Identical windows have the same anchor, so no duplicate is missed. Adjacent windows usually share
an anchor too, so only about one hash per five words is shuffled.

1. Seed: join documents on the anchors that occur in more than one document.
2. Extend: compare each occurrence word by word, in both directions, with only the anchor's first
   occurrence. A passage in a million documents needs a million comparisons rather than an
   all-pairs comparison.
3. When an extension stops at a mismatch, the windows beyond it may still match a third document.
   Resolve these few windows exactly with a group-by.
4. Merge the overlapping matches of adjacent anchors into maximal duplicate spans.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    make_valid_utf8,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from labstrata.llm.frames import (
    HASH_KEY_COLUMNS,
    SPANS_TYPE,
    with_join_hint,
    join_on_hash_key,
    hash_key_columns,
    merge_spans,
    settle,
    unique_column_name,
    expand_struct,
    count_span_words,
)
from labstrata.llm.words import (
    CASE_PRESERVING_TABLE,
    TokenizedTexts,
    to_list_array,
    chunk_slices,
    map_texts,
    ngram_hashes,
    encode_utf8,
)

MIN_WORDS = 13
ANCHOR_WORDS = 5


class _Anchors(NamedTuple):
    """Each anchor's word position and hash, and the word range covered by the windows that selected it."""

    positions: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def remove_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
) -> DataFrame:
    """Remove every span of at least `min_words` words that also appears in a document with a lower id.

    Words are split on ASCII whitespace and matched exactly, always against the original texts.
    The remaining text keeps its whitespace. Adds `n_words` (before removal), `removed` (spans of word
    positions) and `n_removed`.

    All rows are returned. A null text stays null and has zero words. Rows with the same id are not
    deduplicated against each other, so duplicate rows get identical results. Rows with a null id are
    excluded from matching.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("An anchor must have from one to min_words words")
    winnowing = {"min_words": min_words, "anchor_words": anchor_words}
    texts = documents.select(
        col(id_column).alias("id"), col(text).alias("text")
    ).dropna()
    extended = settle(_extend_seeds(settle(_find_seeds(texts, winnowing))))
    matches = _extended_matches(extended, **winnowing).unionByName(
        _find_remaining_matches(extended, **winnowing)
    )

    spans_col = unique_column_name(documents, "repeats")
    duplicate_spans = (
        matches.groupBy("id", "digest")
        .agg(collect_set(struct("start", "end")).alias("matches"))
        .select(
            *hash_key_columns("id", "digest"),
            merge_spans(col("matches")).alias(spans_col),
        )
    )
    with_spans = join_on_hash_key(
        documents, [id_column, xxhash64(text)], duplicate_spans
    )
    spans = coalesce(spans_col, array().cast(SPANS_TYPE))
    cleaned = map_texts(_remove_spans, "text string, n_words long", text, spans)
    fields = cleaned["text"].alias(text), cleaned["n_words"].alias("n_words")
    result = struct(
        *fields, spans.alias("removed"), count_span_words(spans).alias("n_removed")
    )
    return expand_struct(with_spans, result).drop(spans_col)


def _find_seeds(texts: DataFrame, winnowing: dict[str, int]) -> DataFrame:
    """Return each occurrence of a shared anchor with the `before` and `after` context covered by its windows."""
    hashes = map_texts(partial(_extract_anchors, **winnowing), "array<long>", "text")
    anchors = texts.select("id", explode(hashes).alias("anchor"))
    shared = settle(_first_id_per_shared_key(anchors, "anchor").select("anchor"))
    shared_by_id = (
        anchors.join(with_join_hint(shared), "anchor")
        .groupBy("id")
        .agg(collect_set("anchor").alias("wanted"))
    )
    candidates = texts.join(with_join_hint(settle(shared_by_id)), "id").select(
        "id",
        xxhash64("text").alias("digest"),
        make_valid_utf8("text").alias("text"),
        "wanted",
    )
    schema = "digest long, anchor long, position long, n_before long, n_after long, before string, after string"
    return candidates.mapInArrow(
        partial(_extract_anchor_contexts, **winnowing),
        f"id {dict(texts.dtypes)['id']}, {schema}",
    )


def _first_id_per_shared_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the minimum id as `first_id` for each key that has more than one distinct id."""
    id_ranges = df.groupBy(*key_cols).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    return id_ranges.filter(col("first_id") < col("last_id")).drop("last_id")


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Count the words to the `left` and `right` of each seed that match its anchor's first occurrence.

    `anchor` and the context `words` are null unless the extension stopped before the end of the context.
    """
    first_seeds = seeds.groupBy("anchor").agg(
        F.min(struct("id", "position", "before", "after")).alias("first")
    )

    def count_matching_words(side: str, reverse: bool) -> Column:
        current = col(side)
        reference = col("first")[side]
        words = [
            F.reverse(_split_words(text)) if reverse else _split_words(text)
            for text in (current, reference)
        ]
        word_matches = zip_with(*words, lambda word, other: word.eqNullSafe(other))
        match_length = array_position(array_append(word_matches, False), False) - 1
        return when(current == reference, col(f"n_{side}")).otherwise(match_length)

    is_partial_match = col("left") + col("right") < col("n_before") + col("n_after")
    return (
        seeds.join(with_join_hint(settle(first_seeds)), "anchor")
        .withColumns(
            {
                "left": count_matching_words("before", True),
                "right": count_matching_words("after", False),
            }
        )
        .withColumn("words", when(is_partial_match, concat_ws(" ", "before", "after")))
        .withColumn("anchor", when(is_partial_match, col("anchor")))
        .withColumn("is_later", col("id") > col("first.id"))
        .drop("before", "after", "first")
    )


def _extended_matches(
    extended: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    start = col("position") - col("left")
    end = col("position") + anchor_words + col("right")
    matches = extended.filter(col("is_later") & (end - start >= min_words))
    return matches.select("id", "digest", start.alias("start"), end.alias("end"))


def _find_remaining_matches(
    extended: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Find duplicates among windows that differ from the first occurrence and so can only match each other."""
    offset = col("offset")
    context_size = min_words - anchor_words
    context = F.slice("words", (offset + col("n_before") + 1).cast("int"), context_size)
    windows = settle(
        extended.dropna(subset="words")
        .withColumn("words", _split_words(col("words")))
        .withColumn(
            "offset", explode(sequence(-col("n_before"), col("n_after") - context_size))
        )
        .filter(~offset.between(-col("left"), col("right") - context_size))
        .select(
            "id",
            "digest",
            (col("position") + offset).alias("start"),
            *hash_key_columns("anchor", offset, context),
        )
    )
    return (
        windows.join(
            with_join_hint(
                settle(_first_id_per_shared_key(windows, *HASH_KEY_COLUMNS))
            ),
            list(HASH_KEY_COLUMNS),
        )
        .filter(col("id") > col("first_id"))
        .select("id", "digest", "start", (col("start") + min_words).alias("end"))
    )


def _split_words(phrase: Column) -> Column:
    return array_remove(split(phrase, " "), "")


def _winnow(words: TokenizedTexts, min_words: int, anchor_words: int) -> _Anchors:
    windows = np.flatnonzero(words.room >= min_words)
    if not len(windows):
        return _Anchors(windows, windows, windows, windows)
    hashes = dict(ngram_hashes(words.hashes(), anchor_words))[anchor_words].view(
        np.int64
    )
    positions = (
        windows
        + sliding_window_view(hashes, min_words - anchor_words + 1).argmin(axis=1)[
            windows
        ]
    )
    is_first = np.diff(positions, prepend=-1) != 0
    is_last = np.diff(positions, append=-1) != 0
    return _Anchors(
        positions[is_first],
        hashes[positions[is_first]],
        windows[is_first],
        windows[is_last] + min_words,
    )


def _extract_anchors(texts: pa.Array, **winnowing: int) -> pa.Array:
    """Return each text's anchor hashes, collapsing consecutive duplicates such as those from a repeated word."""
    words = TokenizedTexts(texts, CASE_PRESERVING_TABLE)
    anchors = _winnow(words, **winnowing)
    row_indices = words.owners[anchors.positions]
    is_run_start = (np.diff(row_indices, prepend=-1) != 0) | (
        anchors.hashes != np.roll(anchors.hashes, 1)
    )
    return to_list_array(
        row_indices[is_run_start], anchors.hashes[is_run_start], len(texts)
    )


def _extract_anchor_contexts(
    batches: Iterable[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch[chunk] for chunk in chunk_slices(batch["text"])):
            words = TokenizedTexts(rows["text"], CASE_PRESERVING_TABLE)
            anchors = _winnow(words, min_words, anchor_words)
            is_shared = np.isin(anchors.hashes, rows["wanted"].flatten().to_numpy())
            positions, hashes, starts, ends = (values[is_shared] for values in anchors)
            row_indices = words.owners[positions]
            yield pa.record_batch(
                {
                    "id": rows["id"].take(row_indices),
                    "digest": rows["digest"].take(row_indices),
                    "anchor": hashes,
                    "position": positions - words.bounds[row_indices],
                    "n_before": positions - starts,
                    "n_after": ends - positions - anchor_words,
                    "before": pa.array(words.phrases(starts, positions), pa.string()),
                    "after": pa.array(
                        words.phrases(positions + anchor_words, ends), pa.string()
                    ),
                }
            )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans and their trailing whitespace removed, plus its original word count."""
    words = TokenizedTexts(texts, CASE_PRESERVING_TABLE)
    encoded_texts = encode_utf8(texts)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            text = encoded_texts[row]
            offsets = np.append(
                words.offsets[words.bounds[row] : words.bounds[row + 1]], len(text)
            )
            boundaries = [
                0,
                *(
                    offsets[span[field]]
                    for span in row_spans
                    for field in ("start", "end")
                ),
                len(text),
            ]
            encoded_texts[row] = b"".join(
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
    result = pa.array(
        encoded_texts, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return pa.StructArray.from_arrays([result, words.counts], ["text", "n_words"])

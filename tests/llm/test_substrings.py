"""Test substring deduplication against a brute-force sliding-window lookup."""

from collections import Counter

import pytest

from labstrata.llm.substrings import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    words,
)


def reference_substring_dedup(rows, window_size):
    """Return a Counter of each row's (doc_id, retained words, total word count, removed word count)."""
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids, results = {}, Counter()
    for doc_id, tokens in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(tokens) - window_size + 1):
            first_doc_ids.setdefault(tuple(tokens[i : i + window_size]), doc_id)
    for doc_id, tokens in tokenized:
        starts = range(0 if doc_id is None else len(tokens) - window_size + 1)
        removed_positions = {
            i + offset
            for i in starts
            if first_doc_ids[tuple(tokens[i : i + window_size])] < doc_id
            for offset in range(window_size)
        }
        retained_words = tuple(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        results[doc_id, retained_words, len(tokens), len(removed_positions)] += 1
    return results


def assert_dedup_matches_reference(spark, ids, texts, window_size=13, anchor_size=5):
    result_rows = remove_repeats(
        create_documents_df(spark, texts, doc_id=ids),
        min_words=window_size,
        anchor_words=anchor_size,
    ).collect()
    actual = (
        (
            row.doc_id,
            tuple((row.text or "").encode().split()),
            row.n_words,
            row.n_removed,
        )
        for row in result_rows
    )
    assert Counter(actual) == reference_substring_dedup(zip(ids, texts), window_size)
    assert any(0 < row.n_removed < row.n_words for row in result_rows)


@pytest.mark.parametrize(
    ("size", "anchor", "letters"), [(13, 5, "ab"), (6, 1, "abcd"), (4, 4, "abcdefgh")]
)
def test_handles_small_vocabulary_with_shared_anchors(
    spark, chance, size, anchor, letters
):
    texts = [
        " ".join(chance.choices(letters, k=chance.randrange(120))) for _ in range(40)
    ]
    assert_dedup_matches_reference(
        spark, chance.sample(range(-20, 80), 40), texts, size, anchor
    )


def test_handles_overlapping_excerpts_and_edge_case_texts_and_ids(
    spark, chance, no_broadcast
):
    passage = words(chance, 80)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for _ in range(60):
        start = chance.randrange(70)
        texts.append(
            " ".join(
                [
                    *words(chance, 9),
                    *passage[start : start + chance.randint(10, 30)],
                    "end",
                ]
            )
        )
    ids = [chance.choice([None, *range(40)]) for _ in texts]
    assert_dedup_matches_reference(
        spark, [*ids, *ids[-5:], None], [*texts, *texts[-5:], texts[-1]]
    )


def test_removes_only_repeats_of_at_least_thirteen_words_and_preserves_whitespace(
    spark,
):
    passage = [f"w{i}" for i in range(30)]
    texts = [
        " ".join(passage + passage),
        "Título\n\n" + "\t".join(passage[3:16]) + "\nkept  as is\n",
        " ".join(passage[3:15]),
        " ".join(["start", *passage, "middle", *passage[:14]]),
        None,
    ]
    result_df = remove_repeats(create_documents_df(spark, texts))
    assert collect_by_doc_id(result_df, "text") == [
        texts[0],
        "Título\n\nkept  as is\n",
        texts[2],
        "start middle ",
        None,
    ]
    spans = [
        [(span["start"], span["end"]) for span in removed]
        for removed in collect_by_doc_id(result_df, "removed")
    ]
    assert spans == [[], [(1, 14)], [], [(1, 31), (32, 46)], []]


def test_rejects_anchor_longer_than_min_words(spark):
    with pytest.raises(ValueError, match="anchor"):
        remove_repeats(create_documents_df(spark, ["a"]), min_words=3, anchor_words=4)

"""Test benchmark contamination detection against a brute-force n-gram search."""

import re

import numpy as np
import pyarrow as pa
import pytest

from labstrata.llm.decontamination import WuManber, find_contamination
from labstrata.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from tests.builders import df_from_columns, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_sentence,
    words,
)


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_contamination_search(text, items, window_size):
    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        length = min(window_size, len(item_tokens))
        windows = {
            tuple(item_tokens[i : i + length])
            for i in range(len(item_tokens) - length + 1)
            if item_tokens
        }
        for i in range(len(tokens)):
            if tuple(tokens[i : i + length]) in windows:
                hit_positions.update(range(i, i + length))
                matched_ids.add(item_id)
    return len(tokens), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def create_benchmark_df(spark, items):
    ids, texts = zip(*items) if items else ((), ())
    return df_from_columns(
        spark, item_id=pa.array(ids, pa.int64()), text=pa.array(texts, pa.string())
    )


@pytest.mark.parametrize(
    ("size", "shard_bytes"), [(13, 1 << 20), (13, 300), (5, 1 << 20)]
)
def test_finds_all_matches_with_single_or_multiple_shards(
    spark, chance, size, shard_bytes
):
    def generate_text(count):
        return "".join(
            chance.choice(["a", "B", "é"]) + chance.choice(" ,-\n")
            for _ in range(count)
        )

    items = [
        (item_id, generate_text(count))
        for item_id, count in enumerate([6, 7, 9, 12, 13, 14, 40, 40, 40, 40, 40])
    ]
    items += [
        (3, "One"),
        (None, "two words"),
        (20, None),
        (21, "?!"),
        items[6],
        (100, items[7][1]),
    ]
    overlapping_texts = [
        generate_text(chance.randrange(400)) + chance.choice(items[:11])[1].upper()[:50]
        for _ in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *(text for _, text in items),
        items[6][1][:14],
        items[6][1][14:],
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        window_words=size,
        shard_bytes=shard_bytes,
    )
    for row in result_df.collect():
        hit_positions = [i for span in row.hits for i in range(*span)]
        assert (
            row.n_words,
            hit_positions,
            row["items"],
        ) == reference_contamination_search(row.text, items, size)
        assert row.n_hit == len(hit_positions)


def test_flags_contamination_at_five_percent_overlap(spark):
    item = " ".join(f"q{i}" for i in range(13))
    texts = [
        item + " filler" * 247,
        item + " filler" * 248,
        item.replace("q6", "x"),
        "",
        None,
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, [(1, item)])
    )
    assert collect_by_doc_id(result_df, "contaminated") == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        create_documents_df(spark, ["some words"]), create_benchmark_df(spark, [])
    )
    assert result_df.select("n_words", "n_hit", "items", "contaminated").collect() == [
        (2, 0, [], False)
    ]


def test_wu_manber_skips_most_positions_in_unrelated_text(chance):
    item = TokenizedTexts(
        pa.array([generate_sentence(chance, 200)]), ALPHANUMERIC_TABLE
    )
    text = TokenizedTexts(
        pa.array([" ".join(words(chance, 10_000, "bb"))]), ALPHANUMERIC_TABLE
    )
    assert len(WuManber(item, np.arange(188), 13).candidates(text.hashes())) < 30


def test_deduplicates_patterns_across_benchmark_items():
    items = TokenizedTexts(pa.array(["again " * 200] * 500), ALPHANUMERIC_TABLE)
    text = TokenizedTexts(pa.array(["again " * 1000]), ALPHANUMERIC_TABLE)
    matcher = WuManber(items, np.flatnonzero(items.room >= 13), 13)
    assert len(matcher.keys) == 1 and len(matcher.items) == 500
    match_starts, doc_item_pairs = matcher.occurrences(text, text.hashes())
    assert sorted(match_starts) == list(range(988)) and doc_item_pairs == {
        (0, item) for item in range(500)
    }


def test_searches_corpus_in_one_pass_without_shuffle(spark, small_dir):
    corpus_df, benchmark_df = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = get_physical_plan(find_contamination(corpus_df, benchmark_df))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

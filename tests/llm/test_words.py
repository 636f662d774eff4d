"""Test the shared executor-side tokenizer against regex and split-based references."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labstrata.llm.words import (
    ALPHANUMERIC_TABLE,
    LOWERCASE_TABLE,
    CASE_PRESERVING_TABLE,
    TokenizedTexts,
    slice_by_size,
)

TEXTS = st.lists(
    st.none() | st.text("abAB1_.é日 \t\n\x0b\x1c\u00a0", max_size=40), max_size=6
)

TOKENIZER_CASES = [
    (CASE_PRESERVING_TABLE, lambda text: text.split()),
    (LOWERCASE_TABLE, lambda text: text.lower().split()),
    (ALPHANUMERIC_TABLE, lambda text: re.findall(rb"[a-z0-9\x80-\xff]+", text.lower())),
]


@pytest.mark.parametrize(
    ("alphabet", "cut"),
    TOKENIZER_CASES,
    ids=["verbatim", "lower-cased", "alphanumeric"],
)
@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_tokenizer_produces_expected_tokens_offsets_and_hashes(alphabet, cut, texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), alphabet)
    expected = [
        (row, token)
        for row, text in enumerate(texts)
        for token in cut((text or "").encode())
    ]
    indices = np.arange(len(expected))
    assert (
        list(zip(tokenized.owners, tokenized.phrases(indices, indices + 1))) == expected
    )
    for (row, token), offset in zip(expected, tokenized.offsets):
        assert texts[row].encode().lower().startswith(token.lower(), offset)
    tokens = [token for _, token in expected]
    assert (
        len(set(zip(tokens, tokenized.hashes())))
        == len(set(tokens))
        == len(set(tokenized.hashes()))
    )


def test_long_tokens_differing_at_any_position_have_distinct_hashes():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)] + [
        "a" * size for size in range(1, 100)
    ]
    assert len(
        set(TokenizedTexts(pa.array(variants), CASE_PRESERVING_TABLE).hashes())
    ) == len(variants)


def test_slices_cover_all_rows_within_size_budget():
    sizes = np.array([3, 0, 4, 50, 1, 1, 9, 9])
    slices = slice_by_size(sizes, 10)
    assert (
        np.concatenate([sizes[row_slice] for row_slice in slices]).tolist()
        == sizes.tolist()
    )
    assert all(sizes[row_slice][:-1].sum() < 10 for row_slice in slices)

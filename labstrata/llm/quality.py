"""Text quality classification using logistic regression on hashed word n-grams."""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from labstrata.llm.logistic import Ftrl, SparseRows, count_features, predict_probability
from labstrata.llm.training import ArrayModel, sample_labelled_texts
from labstrata.llm.words import (
    CASE_PRESERVING_TABLE,
    TokenizedTexts,
    hash_to_buckets,
    mix64,
    ngram_hashes,
)

MAX_ROWS = 20_000
FEATURE_BITS = 20
NGRAM_WORDS = 2
THRESHOLD = 0.3
OPTIMIZER = Ftrl(alpha=1.0, beta=0.1, l1=0.02, l2=0.01, epochs=5)

# Word shapes keep symbols and map other bytes to their character class. Non-ASCII bytes count as lowercase letters.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        bytes([*range(ord("A"), ord("Z") + 1), *range(ord("0"), ord("9") + 1)])
        + bytes([*range(ord("a"), ord("z") + 1), *range(128, 256)]),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True, eq=False)
class QualityClassifier(ArrayModel):
    """Text quality classifier based on unigrams and bigrams of both words and word shapes.

    Shape features let the model detect menus, all-caps text and keyword stuffing even in unseen words.
    Each feature value is the square root of its relative frequency, which normalises for text length.

    Attributes:
        weights: one weight per hash bucket, followed by the intercept.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        max_rows: int = MAX_ROWS,
        feature_bits: int = FEATURE_BITS,
        optimizer: Ftrl = OPTIMIZER,
    ) -> Self:
        """Train on at most `max_rows` labels, which mark ids as high quality (1) or low quality (0).

        Rows with a null id, label or text are dropped, and examples are deduplicated. If the
        training set is empty, every text scores 0.5.
        """
        sample = sample_labelled_texts(
            documents, labels, id_column, text, label, max_rows
        )
        return cls(
            optimizer.fit(
                sample, partial(_features, bits=feature_bits), 1 << feature_bits
            )
        )

    def score(
        self, documents: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add `score` (the probability of high quality) and `predicted` (1 if score >= threshold, else 0).

        All rows are returned, and identical texts get the same score. Null and empty texts have no
        features, so their score depends only on the intercept.
        """
        featurize = partial(_features, bits=(len(self.weights) - 1).bit_length() - 1)
        scored = documents.withColumn(
            "score", predict_probability(text, featurize, self.weights)
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _features(texts: pa.Array, bits: int) -> SparseRows:
    words = TokenizedTexts(texts, CASE_PRESERVING_TABLE)
    word_hashes = words.hashes()
    remaining_words = words.room
    row_indices, features = [], []
    for token_hashes in (word_hashes, _hash_word_shapes(words, word_hashes)):
        for length, hashes in ngram_hashes(token_hashes, NGRAM_WORDS):
            row_indices.append(words.owners[remaining_words >= length])
            features.append(hash_to_buckets(hashes[remaining_words >= length], bits))
    counts = count_features(np.concatenate(row_indices), np.concatenate(features))
    row_totals = np.bincount(counts.owners, counts.values)
    return counts._replace(values=np.sqrt(counts.values / row_totals[counts.owners]))


def _hash_word_shapes(words: TokenizedTexts, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: the classes of its first and last two bytes, and whether the next word repeats it."""
    text_bytes = np.frombuffer(words.data, np.uint8)
    first = words.starts[:-1]
    last = words.starts[1:] - 2
    shapes = ((word_hashes == np.roll(word_hashes, -1)) & (words.room > 1)).astype(
        np.uint64
    )
    for offsets in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES[text_bytes[offsets]]
    return mix64(shapes)

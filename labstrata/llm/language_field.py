"""Executor-side feature extraction, inference and training for the language tagger's CRF.

A word's features are its prefixes, suffixes, character n-grams and language label in the lexicon.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labstrata.llm.crf import forward_backward
from labstrata.llm.words import (
    ALPHANUMERIC_TABLE,
    SPACE,
    TokenizedTexts,
    to_list_array,
    hash_to_buckets,
    decode_code_points,
    ngram_hashes,
)

UNDETERMINED = "und"

FEATURE_BITS = 17
NGRAM_LETTERS = 3
AFFIX_LETTERS = 4

MEAN_RUN_WORDS = 25
BATCH_WORDS = 2048
EPOCHS = 2
MIN_UPDATES = 60
FEATURE_LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.5

LETTERS = ALPHANUMERIC_TABLE.translate(bytes.maketrans(b"0123456789", b" " * 10))


class _Features(NamedTuple):
    """Sparse features for a batch of words, stored once per distinct word."""

    kinds: np.ndarray
    owners: np.ndarray
    features: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(self.owners, row[self.features]) for row in weights]
        )[:, self.kinds]


@dataclass(frozen=True, eq=False)
class LanguageCrf:
    """Parameters of a linear-chain CRF. Words are lowercased sequences of letters and combining marks.

    Attributes:
        languages: language names, indexed by label.
        lexicon, lexicon_labels: sorted word hashes and their corresponding labels.
        weights: feature weight matrix of shape (labels, hash buckets).
        transitions: label-to-label transition scores.
    """

    languages: np.ndarray
    lexicon: np.ndarray
    lexicon_labels: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def summarize(self, texts: pa.Array) -> pa.Array:
        """Return each text's dominant language, its expected fraction of words, and the language switch count."""
        words, marginals, languages = self._infer(texts)
        expected_counts = np.stack(
            [np.bincount(words.owners, row, len(texts)) for row in marginals]
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        fractions = np.minimum(
            expected_counts.max(axis=0) / np.maximum(words.counts, 1), 1.0
        )
        switches = np.flatnonzero(
            (np.diff(marginals.argmax(axis=0)) != 0) & (np.diff(words.owners) == 0)
        )
        fields = {
            "lang_pred": np.where(
                has_letter, languages[expected_counts.argmax(axis=0)], UNDETERMINED
            ),
            "score": fractions * has_letter,
            "n_switches": np.bincount(words.owners[switches], minlength=len(texts)),
        }
        return pa.record_batch(fields).to_struct_array()

    def label(self, texts: pa.Array) -> pa.Array:
        """Tag each word in each text with its most likely language and that language's probability."""
        words, marginals, languages = self._infer(texts)
        word_indices = np.arange(len(words.owners))
        fields = {
            "word": pa.array(
                words.phrases(word_indices, word_indices + 1), pa.string()
            ),
            "lang": pa.array(languages).take(marginals.argmax(axis=0)),
            "probability": marginals.max(axis=0),
        }
        return to_list_array(
            words.owners, pa.record_batch(fields).to_struct_array(), len(texts)
        )

    def _infer(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the tokenized texts, per-word marginal label probabilities, and label names."""
        words = _tokenize(texts)
        if not len(self.languages) or not len(words.owners):
            return words, np.zeros((1, len(words.owners))), np.array([UNDETERMINED])
        scores = self._features(
            words, words.hashes(), np.arange(len(words.owners))
        ).scores(self.weights)
        is_sequence_start = np.diff(words.owners, prepend=-1) != 0
        return (
            words,
            forward_backward(scores, self.transitions, is_sequence_start).marginals,
            self.languages,
        )

    def _features(
        self, words: TokenizedTexts, hashes: np.ndarray, word_indices: np.ndarray
    ) -> _Features:
        encoded = pa.array(hashes[word_indices]).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        unique_hashes = encoded.dictionary.to_numpy()
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[word_ids] = word_indices

        # The lexicon feature uses the label as its bucket index; out-of-vocabulary words use the next bucket.
        positions = np.searchsorted(self.lexicon, unique_hashes)
        in_lexicon = np.append(self.lexicon, np.uint64(0))[positions] == unique_hashes
        lexicon_features = np.where(
            in_lexicon,
            np.append(self.lexicon_labels, 0)[positions],
            len(self.languages),
        )
        feature_word_ids = [np.arange(len(unique_hashes))]
        features = [lexicon_features]

        # Pad each word with spaces so that n-grams containing a space represent prefixes and suffixes.
        code_points = decode_code_points(
            b" ".join([b"", *words.phrases(unique_indices, unique_indices + 1), b""])
        )
        is_space = code_points[:-1] == SPACE
        char_word_ids = np.cumsum(is_space) - 1
        max_lengths = (
            np.flatnonzero(code_points == SPACE)[char_word_ids + 1]
            + 1
            - np.arange(len(char_word_ids))
        )
        for length, ngrams in ngram_hashes(code_points, AFFIX_LETTERS + 1):
            is_affix = is_space | (max_lengths == length)
            ngram_starts = np.flatnonzero(
                (max_lengths >= length) & (is_affix | (length <= NGRAM_LETTERS))
            )
            feature_word_ids.append(char_word_ids[ngram_starts])
            features.append(hash_to_buckets(ngrams[ngram_starts], FEATURE_BITS))
        return _Features(
            word_ids, np.concatenate(feature_word_ids), np.concatenate(features)
        )

    def train(self, shard: pa.Table) -> np.ndarray:
        """Maximise conditional likelihood on spliced text with AdaGrad; return flattened [weights, transitions]."""
        words = _tokenize(shard["text"])
        n_labels = len(self.languages)
        hashes = words.hashes()
        labels = shard["label"].to_numpy()[words.owners]
        weights, weight_sq_grads = np.zeros(
            (2, n_labels, 1 << FEATURE_BITS), np.float32
        )
        transitions, transition_sq_grads = np.zeros((2, n_labels, n_labels), np.float32)
        for batch in _build_spliced_batches(words):
            batch_features = self._features(words, hashes, batch)
            posterior = forward_backward(
                batch_features.scores(weights), transitions, np.arange(len(batch)) == 0
            )
            targets = np.eye(n_labels)[:, labels[batch]]
            buckets, inverse_indices = np.unique(
                batch_features.features, return_inverse=True
            )
            errors = (
                np.bincount(batch_features.kinds, row)[batch_features.owners]
                for row in targets - posterior.marginals
            )
            gradient = np.stack([np.bincount(inverse_indices, row) for row in errors])
            weight_sq_grads[:, buckets] += gradient**2
            weights[:, buckets] += (
                FEATURE_LEARNING_RATE
                * gradient
                / (1 + np.sqrt(weight_sq_grads[:, buckets]))
            )
            gradient = targets[:, :-1] @ targets[:, 1:].T - posterior.transitions
            transition_sq_grads += gradient**2
            transitions += (
                TRANSITION_LEARNING_RATE * gradient / (1 + np.sqrt(transition_sq_grads))
            )
        return np.hstack([weights, transitions]).ravel()


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\x00-\x7F]+", " "),
        LETTERS,
    )


def _build_spliced_batches(words: TokenizedTexts) -> list[np.ndarray]:
    """Build batches of word indices by shuffling random-length spans from different documents."""
    rng = np.random.default_rng(0)
    n_words = len(words.owners)
    batches, epochs = [], 0
    while n_words and (epochs < EPOCHS or len(batches) < MIN_UPDATES):
        span_ids = np.cumsum(
            (rng.random(n_words) < 1 / MEAN_RUN_WORDS)
            | (np.diff(words.owners, prepend=0) != 0)
        )
        order = np.argsort(rng.permutation(span_ids[-1] + 1)[span_ids], kind="stable")
        batches += np.array_split(order, max(1, n_words // BATCH_WORDS))
        epochs += 1
    return batches

"""Sparse logistic regression for text, trained with follow-the-regularised-leader (FTRL) updates.

McMahan et al., "Ad click prediction: a view from the trenches", KDD 2013.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from labstrata.llm.training import train_with_parameter_averaging
from labstrata.llm.words import chunk_slices, map_texts

SHARD_ROWS = 2500


class SparseRows(NamedTuple):
    """A sparse feature matrix in COO format with one row per text. Entries are unique and sorted by row."""

    owners: np.ndarray
    features: np.ndarray
    values: np.ndarray


Featurizer = Callable[[pa.Array], SparseRows]


def count_features(row_indices: np.ndarray, features: np.ndarray) -> SparseRows:
    """Aggregate (row index, feature) occurrences into per-text feature counts."""
    packed_keys, counts = np.unique(row_indices << 32 | features, return_counts=True)
    return SparseRows(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rates of alpha / (beta + norm of past gradients)."""

    alpha: float
    beta: float
    l1: float
    l2: float
    epochs: int

    def fit(
        self, sample: DataFrame, featurize: Featurizer, n_features: int
    ) -> np.ndarray:
        """Train on the `text` and `label` columns and return the feature weights followed by the intercept."""
        train = partial(self.train, featurize=featurize, n_features=n_features)
        return train_with_parameter_averaging(sample, train, n_features + 1, SHARD_ROWS)

    def train(
        self, shard: pa.Table, featurize: Featurizer, n_features: int
    ) -> np.ndarray:
        """Train on a single task's shard with one update per example and return the weights."""
        examples = []
        for chunk in chunk_slices(shard["text"]):
            rows = featurize(shard["text"][chunk])
            row_offsets = np.searchsorted(
                rows.owners, np.arange(1, chunk.stop - chunk.start)
            )
            for features, values in zip(
                np.split(rows.features, row_offsets), np.split(rows.values, row_offsets)
            ):
                examples.append(
                    (np.append(features, n_features), np.append(values, 1.0))
                )
        grad_sums, grad_norms = np.zeros((2, n_features + 1))
        for (features, values), label in self.epochs * list(
            zip(examples, shard["label"].to_pylist())
        ):
            active_sums = grad_sums[features]
            active_norms = grad_norms[features]
            weights = self._leader(active_sums, active_norms)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            grad_norms[features] = updated_norms = np.sqrt(
                active_norms**2 + gradient**2
            )
            grad_sums[features] = (
                active_sums
                + gradient
                - (updated_norms - active_norms) / self.alpha * weights
            )
        return self._leader(grad_sums, grad_norms)

    def _leader(self, grad_sums: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        """Return the weights minimising the cumulative regularised loss; exactly 0 where |grad_sums| <= l1."""
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / (
            (self.beta + grad_norms) / self.alpha + self.l2
        )


def predict_probability(
    text: Column | str, featurize: Featurizer, weights: np.ndarray
) -> Column:
    """Predict the probability of label 1 for each text using a sparse dot product with the fitted weights."""

    def score_batch(texts: pa.Array) -> pa.Array:
        rows = featurize(texts)
        dot_products = np.bincount(
            rows.owners, weights[rows.features] * rows.values, len(texts)
        )
        return pa.array(_sigmoid(dot_products + float(weights[-1])))

    return map_texts(score_batch, "double", text)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))

"""Toxicity scoring using a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Wang and Manning, "Baselines and bigrams: simple, good sentiment and topic classification", ACL 2012.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, when

from labstrata.llm.frames import settle
from labstrata.llm.logistic import (
    Featurizer,
    Ftrl,
    SparseRows,
    count_features,
    predict_probability,
)
from labstrata.llm.training import ArrayModel, sample_labelled_texts
from labstrata.llm.words import (
    hash_to_buckets,
    chunk_slices,
    decode_code_points,
    ngram_hashes,
    encode_utf8,
)

MAX_ROWS = 20_000
NGRAM_LENGTHS = range(3, 7)
FEATURE_BITS = 22
THRESHOLD = 0.3
OPTIMIZER = Ftrl(alpha=0.3, beta=1.0, l1=1.0, l2=1.0, epochs=20)

# Cap an n-gram's contribution per text at this many occurrences so that spam can't dominate a class.
SATURATION = 8

# Additive smoothing pseudocount per n-gram, split between the classes in proportion to their total counts.
SMOOTHING = 16.0

# Minimum G-test statistic for selecting an n-gram as a feature (the critical value at p = 0.01).
MIN_EVIDENCE = 6.63


@dataclass(frozen=True, eq=False)
class ToxicityClassifier(ArrayModel):
    """Toxicity classifier that compares n-gram counts with those expected in clean text of the same length.

    Insults are rare in clean text, so longer texts don't dilute them, while common n-grams don't inflate the score.

    Attributes:
        ngrams: sorted hash buckets of the discriminative n-grams.
        ratios: log-count ratio of each n-gram, used to scale its feature value.
        clean_rates: occurrences of each n-gram per character of clean text.
        weights: one weight per n-gram, followed by the intercept.
    """

    ngrams: np.ndarray
    ratios: np.ndarray
    clean_rates: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_rows: int = MAX_ROWS,
        optimizer: Ftrl = OPTIMIZER,
    ) -> Self:
        """Train on at most `max_rows` labels, which mark ids as toxic (1) or clean (0).

        Rows with a null id, label or text are dropped, and examples are deduplicated. If the
        training set is empty, every text scores 0.5.
        """
        sample = sample_labelled_texts(
            documents, labels, id_column, text, label, max_rows
        )
        ngram_stats = [
            column.to_numpy()
            for column in log_count_ratios(sample).toArrow().sort_by("ngram").columns
        ]
        return cls(
            *ngram_stats,
            optimizer.fit(sample, _make_featurizer(*ngram_stats), len(ngram_stats[0])),
        )

    def score(
        self, documents: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add `score` (the probability of being toxic) and `predicted` (1 if score >= threshold, else 0).

        All rows are returned, and identical texts get the same score. Null and empty texts have no
        features, so their score depends only on the intercept.
        """
        featurize = _make_featurizer(self.ngrams, self.ratios, self.clean_rates)
        scored = documents.withColumn(
            "score", predict_probability(text, featurize, self.weights)
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def log_count_ratios(sample: DataFrame) -> DataFrame:
    """Return each discriminative `ngram` with its toxic-to-clean log-count `ratio` and its `clean_rate`.

    The result has at most 2 ** FEATURE_BITS rows and is empty unless the sample contains both classes.
    """
    counts = settle(
        sample.mapInArrow(
            _count_ngrams_by_label, "ngram long, clean int, toxic int, squares int"
        )
        .groupBy("ngram")
        .agg(*(F.sum(name).alias(name) for name in ("clean", "toxic", "squares")))
    )
    clean, toxic = col("clean"), col("toxic")
    total_clean, total_toxic = counts.agg(F.sum(clean), F.sum(toxic)).first()
    if not (total_clean and total_toxic):
        return counts.select(
            "ngram", lit(0.0).alias("ratio"), lit(0.0).alias("clean_rate")
        ).limit(0)
    prior = total_toxic / (total_clean + total_toxic)

    def g_test_term(count: Column, class_prior: float) -> Column:
        return when(
            count > 0, 2 * count * log(count / (class_prior * (clean + toxic)))
        ).otherwise(0.0)

    ratio = log((toxic / prior + SMOOTHING) / (clean / (1 - prior) + SMOOTHING))
    # Occurrences within a text aren't independent, so raise the significance threshold for bursty n-grams.
    burstiness = col("squares") / (clean + toxic)
    is_significant = (
        g_test_term(toxic, prior) + g_test_term(clean, 1 - prior)
        >= MIN_EVIDENCE * burstiness
    )
    clean_chars = (
        sample.filter(col("label") == 0).agg(F.sum(F.length("text"))).first()[0]
    )
    return counts.filter(is_significant).select(
        "ngram", ratio.alias("ratio"), (clean / clean_chars).alias("clean_rate")
    )


def _iter_hashed_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, hash buckets) for each n-gram length. Texts are lowercased and padded with spaces."""
    code_points = [
        decode_code_points(b" ".join([b"", *text.split(), b""]))
        for text in encode_utf8(pc.utf8_lower(texts))
    ]
    row_indices = np.repeat(np.arange(len(texts)), [len(text) for text in code_points])
    for length, hashes in ngram_hashes(np.concatenate(code_points), max(NGRAM_LENGTHS)):
        if length in NGRAM_LENGTHS:
            starts = np.flatnonzero(
                row_indices[length - 1 :]
                == row_indices[: max(0, len(row_indices) - length + 1)]
            )
            yield row_indices[starts], hash_to_buckets(hashes[starts], FEATURE_BITS)


def _count_ngrams_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each n-gram's clean count, toxic count and sum of squared per-text counts within a partition."""
    sums = np.zeros((3, 1 << FEATURE_BITS), np.int32)
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            rows = count_features(
                *map(np.concatenate, zip(*_iter_hashed_ngrams(batch["text"][chunk])))
            )
            labels = batch["label"][chunk].to_numpy().astype(np.int64)
            counts = np.minimum(rows.values, SATURATION).astype(np.int32)
            np.add.at(
                sums.reshape(-1),
                labels[rows.owners] << FEATURE_BITS | rows.features,
                counts,
            )
            np.add.at(sums[2], rows.features, counts**2)
    for buckets in np.array_split(np.flatnonzero(sums[2]), 64):
        yield pa.record_batch(
            [buckets, *sums[:, buckets]], ["ngram", "clean", "toxic", "squares"]
        )


def _make_featurizer(
    ngrams: np.ndarray, ratios: np.ndarray, clean_rates: np.ndarray
) -> Featurizer:
    in_vocabulary = np.zeros(1 << FEATURE_BITS, bool)
    in_vocabulary[ngrams] = True

    def featurize(texts: pa.Array) -> SparseRows:
        matches = []
        for row_indices, buckets in _iter_hashed_ngrams(texts):
            match_indices = np.flatnonzero(in_vocabulary[buckets])
            matches.append((row_indices[match_indices], buckets[match_indices]))
        row_indices, buckets, counts = count_features(
            *map(np.concatenate, zip(*matches))
        )
        features = np.searchsorted(ngrams, buckets)
        expected_counts = (
            clean_rates[features]
            * pc.utf8_length(texts).fill_null(0).to_numpy()[row_indices]
        )
        log_lift = np.log(
            np.clip((1 + counts) / (1 + expected_counts), 1, 1 + SATURATION)
        )
        return SparseRows(row_indices, features, ratios[features] * log_lift)

    return featurize

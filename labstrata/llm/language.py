"""Word-level language identification, including mixed text, with a linear-chain conditional random field (CRF).

King and Abney, "Labeling the languages of words in mixed-language documents using weakly supervised
methods", NAACL 2013.

Training needs only document-level labels: word spans from different documents are spliced into synthetic
mixed-language text, from which language transitions and word feature weights are learned jointly.
"""

from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    explode,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    regexp_extract_all,
)

from labstrata.llm.frames import bounded_sample, settle, expand_struct
from labstrata.llm.language_field import FEATURE_BITS, LETTERS, LanguageCrf
from labstrata.llm.training import ArrayModel, train_with_parameter_averaging
from labstrata.llm.words import TokenizedTexts, map_texts

MAX_ROWS = 4_000
SHARD_ROWS = 400
MAX_LANGUAGES = 256

# The lexicon keeps the top words by document frequency that occur in several documents, nearly all in one language.
LEXICON_WORDS = 100_000
LEXICON_MIN_DOCUMENTS = 3
LEXICON_MIN_SHARE = 0.9


class LanguageTagger(LanguageCrf, ArrayModel):
    """A fitted CRF with a DataFrame API. Only the base `LanguageCrf` is serialized to tasks."""

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_col: str = "text",
        language_col: str = "lang",
        max_rows: int = MAX_ROWS,
    ) -> Self:
        """Train on at most `max_rows` documents, sampled evenly across languages.

        Rows with a null text or language are skipped, and duplicates are dropped. With no training data,
        every text is classified as undetermined. Raises ValueError for more than MAX_LANGUAGES labels.
        """
        df = documents.select(
            col(text_col).alias("text"), col(language_col).cast("string").alias("lang")
        ).dropna()
        doc_counts = dict(sorted(df.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"{language_col} holds more than {MAX_LANGUAGES} languages"
            )
        label = (
            array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
        )
        rates = lit(
            [max_rows / len(doc_counts) / n_docs for n_docs in doc_counts.values()]
        ).cast("array<double>")
        df = df.select("text", label.cast("int").alias("label"))
        sample = bounded_sample(df, max_rows, rates[col("label")])
        sample = settle(
            sample.withColumn("text", make_valid_utf8("text")).repartition("text")
        )

        n_labels = len(doc_counts)
        crf = LanguageCrf(
            np.array(list(doc_counts), str),
            *_build_lexicon(sample),
            np.zeros((n_labels, 0)),
            np.zeros((n_labels, n_labels)),
        )
        params = train_with_parameter_averaging(
            sample, crf.train, n_labels * ((1 << FEATURE_BITS) + n_labels), SHARD_ROWS
        )
        weights, transitions = np.hsplit(
            params.reshape(n_labels, (1 << FEATURE_BITS) + n_labels),
            [1 << FEATURE_BITS],
        )
        return cls(crf.languages, crf.lexicon, crf.lexicon_labels, weights, transitions)

    def identify(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `lang_pred` (the dominant language), `score` (its expected fraction of words) and `n_switches`.

        All rows are preserved, and identical texts get the same prediction. Ties resolve to the first
        language in sorted order. Null texts and texts without letters get `und` with a score of 0.
        """
        result_type = "lang_pred string, score double, n_switches long"
        return expand_struct(
            documents,
            map_texts(LanguageCrf(**vars(self)).summarize, result_type, text_col),
        )

    def tag_words(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a `words` array listing each `word` in order with its most likely `lang` and its `probability`."""
        result_type = "array<struct<word: string, lang: string, probability: double>>"
        return documents.withColumn(
            "words", map_texts(LanguageCrf(**vars(self)).label, result_type, text_col)
        )


def _build_lexicon(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of language-specific words and their labels."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]+"), 0))
    max_count = col("most")
    total_count = col("total")
    entries = (
        sample.select("label", explode(words).alias("word"))
        .groupBy("word", "label")
        .count()
        .groupBy("word")
        .agg(
            max_by("label", "count").alias("label"),
            F.max("count").alias("most"),
            F.sum("count").alias("total"),
        )
        .filter(
            (max_count >= LEXICON_MIN_DOCUMENTS)
            & (max_count >= LEXICON_MIN_SHARE * total_count)
        )
        .orderBy(max_count.desc(), "word")
        .limit(LEXICON_WORDS)
        .toArrow()
    )
    hashes = TokenizedTexts(entries["word"], LETTERS).hashes()
    order = np.argsort(hashes)
    return hashes[order], entries["label"].to_numpy()[order]

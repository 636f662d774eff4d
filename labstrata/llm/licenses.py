"""Licence detection using a trained paragraph classifier, confirmed by template matching.

A multinomial logistic regression on sparse word unigrams and bigrams assigns each paragraph to a
licence family or to `unknown`. Probabilities are calibrated on held-out examples with temperature scaling
and an offset for the unknown class (Guo et al., "On calibration of modern neural networks", ICML 2017).
A prediction is confirmed only if the paragraph also contains most of one of that family's templates. Each
family is scored without the features attributed to others, so a paragraph can declare multiple licences.

The fitted model compiles to a native Spark expression, so scanning needs no Python UDF, join or shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_repeat,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    flatten,
    forall,
    from_json,
    greatest,
    inline,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from labstrata.llm import license_templates
from labstrata.llm.frames import bounded_sample, let, settle, uniform
from labstrata.models.store import StoredModel

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8

# A paragraph ends at a blank line, or at a line break after the end of a sentence.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"

# Bigrams with these prefixes link a name to its lead-in, which a second name lacks: "under the MIT License or GPLv2".
CONNECTOR_WORDS = ("a ", "identifier ", "of ", "the ", "under ")

MAX_ROWS = 400
VARIANTS = 24
MAX_DROPOUT = 0.15
NOISE_WORDS = 6
HOLDOUT_FRACTION = 0.2
REGULARIZATION = 1e-4
MAX_ITERATIONS = 25
TRAINING_TASKS = 2

# Grid search values for calibration.
TEMPERATURES = [0.5, 0.7, 1.0, 1.4, 2.0]
UNKNOWN_OFFSETS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


@dataclass(frozen=True)
class LicenseScanner(StoredModel):
    """A fitted classifier and its templates. Model size depends only on the templates.

    Attributes:
        families: class names, with UNKNOWN first.
        vocabulary: template n-grams. Features are indices into this list.
        templates: feature indices of each template, grouped by class.
        weights: coefficient matrix of shape (features, classes).
        intercepts: one intercept per class.
    """

    families: list[str]
    vocabulary: list[str]
    templates: list[list[list[int]]]
    weights: list[list[float]]
    intercepts: list[float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_col: str = "text",
        templates: Sequence[tuple[str, str]] | None = None,
        max_rows: int = MAX_ROWS,
    ) -> Self:
        """Train on (family, template) pairs, defaulting to the built-in templates for common licences.

        The unknown class is trained on one paragraph from each of up to `max_rows` documents, excluding
        template matches, plus built-in hard negatives. The hard negatives suffice if no paragraphs remain.
        """
        spark = documents.sparkSession
        templates = list(templates or license_templates.templates())
        families = [UNKNOWN, *sorted({family for family, _ in templates})]
        templates_df = _create_templates_df(
            spark, [(families.index(family), text) for family, text in templates]
        )
        template_ngrams = templates_df.select(
            "label", _extract_ngrams(_tokenize(col("wording")))
        ).collect()
        # Short n-grams are the most frequent, so sorting them first speeds up linear lookups.
        vocabulary = sorted(
            {ngram for _, ngrams in template_ngrams for ngram in ngrams},
            key=lambda x: (len(x), x),
        )
        features: list[list[list[int]]] = [[] for _ in families]
        for label, ngrams in template_ngrams:
            features[label].append(sorted(map(vocabulary.index, set(ngrams))))
        untrained = cls(families, vocabulary, features, [], [])

        examples = settle(
            untrained._examples(
                templates_df, documents.select(col(text_col).alias("text")), max_rows
            )
        )
        is_held_out = col("is_held_out")
        return untrained._trained(examples.filter(~is_held_out))._calibrated(
            examples.filter(is_held_out)
        )

    def scan(
        self,
        documents: DataFrame,
        text_col: str = "text",
        min_probability: float = MIN_PROBABILITY,
        min_similarity: float = MIN_SIMILARITY,
    ) -> DataFrame:
        """Add `findings` and `licenses` (the sorted, distinct families of the confirmed findings).

        Each finding has a zero-based `paragraph` index, a `family` that outscores unknown, its `probability`,
        its `similarity` (the fraction of the closest template's n-grams present), and `confirmed` (whether
        both thresholds are met). For a fully named family, the probability is normalised against unknown
        only; otherwise against all classes, because related licences have similar text. Ties resolve to
        unknown. All rows are preserved, including duplicates; null or empty texts have no findings.
        """

        def scan_paragraph(paragraph: Column, paragraph_index: Column) -> Column:
            features = self._features(_extract_ngrams(_tokenize(paragraph)))
            return let(
                features,
                lambda feature_ids: self._findings(
                    feature_ids, paragraph_index, min_similarity
                ),
            )

        def add_confirmed_flag(finding: Column) -> Column:
            meets_thresholds = (finding["probability"] >= min_probability) & (
                finding["similarity"] >= min_similarity
            )
            return finding.withField("confirmed", meets_thresholds)

        findings = transform(
            flatten(transform(_split_paragraphs(col(text_col)), scan_paragraph)),
            add_confirmed_flag,
        )
        confirmed_families = F.filter("findings", lambda finding: finding["confirmed"])[
            "family"
        ]
        # Wrap the scan in a generator so it is evaluated only once, even if the caller filters on its result.
        scanned_df = documents.withColumn("findings", explode(array(findings)))
        return scanned_df.withColumn(
            "licenses", sort_array(array_distinct(confirmed_families))
        )

    def _findings(
        self, features: Column, paragraph_index: Column, min_similarity: float
    ) -> Column:
        """Return a paragraph's findings, scoring each family on its assigned features plus unassigned ones.

        A family is assigned the features of its templates with a full name match. The top class on the remaining
        features gets all of its template features, so that an inexact declaration doesn't also match related licences.
        """

        def get_unassigned(assignments: Column) -> Column:
            return array_except(features, flatten(assignments))

        def build_finding(
            label: Column, scores: Column, name_matches: Column
        ) -> Column:
            has_name_match = size(name_matches[label]) > 0
            templates = self._templates()[label]
            softmax_logits = when(
                has_name_match, array(scores[0], scores[label])
            ).otherwise(scores)
            # Exclude features of nearby declarations so they don't inflate an incidental mention's similarity.
            masked_templates = transform(
                templates,
                lambda template: array_except(template, flatten(name_matches)),
            )
            finding = struct(
                paragraph_index.alias("paragraph"),
                _nested_literal(self.families, "array<string>")[label].alias("family"),
                exp(scores[label] - _log_sum_exp(softmax_logits)).alias("probability"),
                _max_template_similarity(
                    features,
                    when(has_name_match, templates).otherwise(masked_templates),
                ).alias("similarity"),
            )
            return when(scores[label] > scores[0], finding)

        def score_families(name_matches: Column, top_label: Column) -> Column:
            def assign_features(matched_features: Column, label: Column) -> Column:
                family_features = array_intersect(
                    features, flatten(self._templates()[label])
                )
                return when(label == top_label, family_features).otherwise(
                    matched_features
                )

            def score_family(assignments: Column, label: Column) -> Column:
                scores = self._scores(
                    array_union(get_unassigned(assignments), assignments[label])
                )
                return let(
                    scores, lambda logits: build_finding(label, logits, name_matches)
                )

            findings = let(
                transform(name_matches, assign_features),
                lambda assignments: transform(
                    assignments, lambda _, i: score_family(assignments, i)
                ),
            )
            has_candidate = (top_label > 0) | (size(flatten(name_matches)) > 0)
            return when(
                has_candidate, F.filter(findings, lambda finding: finding.isNotNull())
            ).otherwise(array())

        def resolve_findings(name_matches: Column) -> Column:
            top_label = let(
                self._scores(get_unassigned(name_matches)),
                lambda scores: array_position(scores, array_max(scores)) - 1,
            )
            return let(top_label, lambda label: score_families(name_matches, label))

        return let(self._named(features, min_similarity), resolve_findings)

    def _named(self, features: Column, min_similarity: float) -> Column:
        """Return, per class, the features of similar templates that fully match apart from CONNECTOR_WORDS bigrams."""

        def get_required_features(template: list[int]) -> list[int]:
            # Long n-grams are the rarest, so checking them first rejects non-matching templates early.
            return [
                feature
                for feature in reversed(template)
                if not self.vocabulary[feature].startswith(CONNECTOR_WORDS)
            ]

        def is_name_match(template: Column) -> Column:
            has_required = forall(
                template["essentials"],
                lambda feature: array_contains(features, feature),
            )
            return has_required & (
                _max_template_similarity(features, array(template["features"]))
                >= min_similarity
            )

        templates_by_class = [
            [
                {"features": template, "essentials": get_required_features(template)}
                for template in family
            ]
            for family in self.templates
        ]
        data_type = "array<array<struct<features: array<int>, essentials: array<int>>>>"
        return transform(
            _nested_literal(templates_by_class, data_type),
            lambda family: flatten(F.filter(family, is_name_match)["features"]),
        )

    def _features(self, ngrams: Column) -> Column:
        known_ngrams = array_distinct(
            F.filter(ngrams, lambda ngram: ngram.isin(self.vocabulary))
        )
        vocabulary = _nested_literal(self.vocabulary, "array<string>")
        return transform(
            known_ngrams,
            lambda ngram: (array_position(vocabulary, ngram) - 1).cast("int"),
        )

    def _scores(self, features: Column) -> Column:
        weights = _nested_literal(self.weights, "array<array<double>>")

        def add_feature_weights(scores: Column, feature: Column) -> Column:
            return zip_with(
                scores, weights[feature], lambda score, weight: score + weight
            )

        return aggregate(
            features,
            _nested_literal(self.intercepts, "array<double>"),
            add_feature_weights,
        )

    def _templates(self) -> Column:
        return _nested_literal(self.templates, "array<array<array<int>>>")

    def _examples(
        self, templates_df: DataFrame, texts: DataFrame, max_rows: int
    ) -> DataFrame:
        """Build training examples with columns `label`, `features` and `is_held_out`.

        Each template and hard negative is augmented with common prefixes and suffixes, word dropout,
        noise words from other templates and, for half of the variants, a background paragraph.
        """
        background = settle(
            bounded_sample(texts.dropna(), max_rows)
            .select(
                _choose_by_hash(_split_paragraphs(col("text")), "text").alias(
                    "paragraph"
                )
            )
            .select(
                explode(
                    array(self._features(_extract_ngrams(_tokenize(col("paragraph")))))
                ).alias("features")
            )
            .filter(
                _max_template_similarity(col("features"), flatten(self._templates()))
                < MIN_SIMILARITY
            )
        )
        contexts = background.groupBy(
            pmod(xxhash64("features"), max_rows).alias("slot")
        ).agg(F.min("features").alias("context"))
        hard_negatives = _create_templates_df(
            texts.sparkSession, [(0, text) for text in license_templates.HARD_NEGATIVES]
        )
        variant = col("variant")
        seed = xxhash64("wording", variant)
        prefix = _choose_by_hash(
            _nested_literal(license_templates.NOTICE_PREFIXES, "array<string>"),
            seed,
            lit(0),
        )
        suffix = _choose_by_hash(
            _nested_literal(license_templates.NOTICE_SUFFIXES, "array<string>"),
            seed,
            lit(1),
        )
        dropout = MAX_DROPOUT * variant / VARIANTS
        words = _tokenize(concat_ws(" ", prefix, "wording", suffix))
        words = F.filter(
            words, lambda _, i: uniform(seed, lit("dropout"), i) >= dropout
        )
        unigrams = _nested_literal(
            [ngram for ngram in self.vocabulary if " " not in ngram], "array<string>"
        )
        noise_words = transform(
            array_repeat(seed, variant % NOISE_WORDS),
            lambda row_seed, i: _choose_by_hash(unigrams, i, row_seed),
        )
        features = array_union(
            self._features(concat(_extract_ngrams(words), noise_words)),
            coalesce("context", array()),
        )
        augmented_examples = (
            templates_df.unionByName(hard_negatives)
            .withColumn("variant", explode(sequence(lit(0), lit(VARIANTS - 1))))
            .withColumn("slot", when(variant % 2 == 1, pmod(seed, max_rows)))
            .join(broadcast(contexts), "slot", "left")
            .select(
                "label",
                features.alias("features"),
                (uniform(seed) < HOLDOUT_FRACTION).alias("is_held_out"),
            )
        )
        background_examples = background.withColumns(
            {"label": lit(0), "is_held_out": uniform("features") < HOLDOUT_FRACTION}
        )
        return augmented_examples.unionByName(background_examples)

    def _trained(self, examples: DataFrame) -> Self:
        feature_names = [str(feature) for feature in range(len(self.vocabulary))]
        vectors = CountVectorizerModel.from_vocabulary(
            feature_names, "names", "vector"
        ).transform(
            examples.select(
                "label", col("features").cast("array<string>").alias("names")
            )
        )
        model = LogisticRegression(
            featuresCol="vector",
            family="multinomial",
            regParam=REGULARIZATION,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ).fit(vectors.coalesce(TRAINING_TASKS))
        weights = model.coefficientMatrix.toArray().T.tolist()
        return replace(
            self, weights=weights, intercepts=model.interceptVector.toArray().tolist()
        )

    def _calibrated(self, examples: DataFrame) -> Self:
        """Return a copy with its parameters adjusted by the temperature and offset that minimise log loss."""
        temperature = col("temperature")
        offset = col("offset")
        adjusted = transform(
            "scores",
            lambda score, label: score / temperature
            + offset * (label == 0).cast("int"),
        )
        best_params = (
            examples.select("label", self._scores(col("features")).alias("scores"))
            .withColumn("temperature", explode(lit(TEMPERATURES)))
            .withColumn("offset", explode(lit(UNKNOWN_OFFSETS)))
            .withColumn(
                "loss",
                let(
                    adjusted, lambda scores: _log_sum_exp(scores) - scores[col("label")]
                ),
            )
            .groupBy("temperature", "offset")
            .agg(avg("loss").alias("loss"))
            .orderBy("loss", "temperature", "offset")
            .first()
        )
        intercepts = [
            intercept / best_params.temperature for intercept in self.intercepts
        ]
        intercepts[0] += best_params.offset
        weights = [
            [weight / best_params.temperature for weight in row] for row in self.weights
        ]
        return replace(self, weights=weights, intercepts=intercepts)


def _nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from a single JSON string that the optimizer parses once."""
    return from_json(lit(json.dumps(value)), data_type)


def _create_templates_df(
    spark: SparkSession, labelled_texts: list[tuple[int, str]]
) -> DataFrame:
    rows = [{"label": label, "wording": text} for label, text in labelled_texts]
    return spark.range(0, 1, 1, 1).select(
        inline(_nested_literal(rows, "array<struct<label: int, wording: string>>"))
    )


def _choose_by_hash(choices: Column, *seed: Column | str) -> Column:
    return let(
        choices, lambda values: values[pmod(xxhash64(*seed), size(values)).cast("int")]
    )


def _split_paragraphs(text: Column) -> Column:
    return split(coalesce(text, lit("")), PARAGRAPH_BREAK)


def _tokenize(text: Column) -> Column:
    normalized_text = F.replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized_text, lit(r"[\p{L}\p{N}]+"), 0)


def _extract_ngrams(words: Column) -> Column:
    def append_bigrams(unigrams: Column) -> Column:
        next_words = F.slice(unigrams, 2, size(unigrams))
        return concat(
            unigrams,
            transform(next_words, lambda word, i: concat(unigrams[i], lit(" "), word)),
        )

    return let(words, append_bigrams)


def _max_template_similarity(features: Column, templates: Column) -> Column:
    def compute_containment(template: Column) -> Column:
        return size(array_intersect(template, features)) / greatest(
            size(template), lit(1)
        )

    return array_max(transform(templates, compute_containment))


def _log_sum_exp(scores: Column) -> Column:
    def shifted_log_sum_exp(max_score: Column) -> Column:
        return max_score + log(
            aggregate(
                scores, lit(0.0), lambda total, score: total + exp(score - max_score)
            )
        )

    return let(array_max(scores), shifted_log_sum_exp)

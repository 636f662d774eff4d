"""Prediction of a positive virus test from the same day's blood count."""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from labstrata.clinical.observations import (
    BLOOD_COUNT_ANALYTES,
    COLLECTION_DATE,
    VIRUS_TEST,
    blood_count_mean_exprs,
    filter_dated_exams,
    is_positive_test,
)
from labstrata.functions.numbers import parse_number, signed_log
from labstrata.hospital import PATIENT_ID
from labstrata.models.store import StoredModel, save_metrics
from labstrata.sources.scratch import materialize

log = logging.getLogger(__name__)

PREDICTORS = ("leucocitos", "linfocitos", "eosinofilos", "plaquetas")

# Winsorize this fraction of each tail, since some values are mistyped by a factor of ten.
TAIL_SHARE = 0.01
RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class VirusRiskModel(StoredModel):
    """A logistic regression on log-transformed predictors.

    Attributes:
        ranges: each predictor's lower bound, median and upper bound in the training data.
        weights: one coefficient per predictor in `ranges`.
    """

    ranges: dict[str, list[float]]
    weights: list[float]
    intercept: float

    @classmethod
    def fit(cls, labelled_days: DataFrame) -> "VirusRiskModel":
        """Fit on labelled patient days, falling back to a base rate if either class is missing."""
        quantiles = [TAIL_SHARE, 0.5, 1 - TAIL_SHARE]
        summary = labelled_days.agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
            *(percentile_approx(name, quantiles).alias(name) for name in PREDICTORS),
        ).first()
        if not (summary.positives and summary.negatives):
            return cls(
                {}, [], math.log((summary.positives + 1) / (summary.negatives + 1))
            )
        ranges = {name: summary[name] for name in PREDICTORS if summary[name]}
        training_data = labelled_days.select(
            "label", array_to_vector(array(*_features(ranges))).alias("features")
        )
        model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(training_data)
        return cls(ranges, model.coefficients.toArray().tolist(), model.intercept)

    def score(self) -> Column:
        """Return the probability of a positive test, computed from the predictor columns."""
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, _features(self.ranges))
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def build_labelled_days(exams: DataFrame) -> DataFrame:
    """Return the patient days with a conclusive test and at least one predictor, in a single scan."""
    analytes = [VIRUS_TEST, *(BLOOD_COUNT_ANALYTES[name] for name in PREDICTORS)]
    return (
        filter_dated_exams(exams.filter(col("de_analito").isin(analytes)))
        .withColumn("value", parse_number(col("de_resultado")))
        .groupBy(PATIENT_ID, COLLECTION_DATE)
        .agg(
            F.max(is_positive_test()).cast("int").alias("label"),
            *blood_count_mean_exprs(PREDICTORS),
        )
        .dropna(subset="label")
        .dropna(how="all", subset=PREDICTORS)
    )


def train_and_score(exams: DataFrame, test_from: date, folder: str) -> DataFrame:
    """Train on the days before `test_from`, save the model, and score all days with the saved model.

    The test set's ROC AUC is logged and saved alongside the model.
    """
    spark = exams.sparkSession
    is_training = col(COLLECTION_DATE) < test_from
    labelled_days = materialize(build_labelled_days(exams))
    VirusRiskModel.fit(labelled_days.filter(is_training)).save(spark, folder)
    predictions = labelled_days.select(
        PATIENT_ID,
        COLLECTION_DATE,
        when(is_training, "train").otherwise("test").alias("split"),
        "label",
        VirusRiskModel.load(spark, folder).score().alias("score"),
    )
    auc = roc_auc(predictions.filter(~is_training))
    log.info("ROC AUC from %s on: %s", test_from, auc)
    save_metrics(spark, folder, test_roc_auc=auc)
    return predictions


def roc_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of `score` against `label`, or None if either class is missing."""
    if predictions.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        predictions
    )


def _features(ranges: dict[str, list[float]]) -> list[Column]:
    """Impute nulls with the median, then clip and log-transform each predictor."""
    return [
        signed_log(least(lit(high), greatest(lit(low), coalesce(name, lit(median)))))
        for name, (low, median, high) in ranges.items()
    ]

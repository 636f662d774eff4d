"""Queries that fit models on the input tables and return their predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from labstrata.models.demographics import fit_age_sex_regression
from labstrata.models.hemoglobin import impute_hemoglobin
from labstrata.models.lab_profiles import cluster_patients
from labstrata.models.mixups import rank_collections
from labstrata.models.virus_risk import train_and_score
from labstrata.models.volume_forecast import forecast_volumes
from labstrata.plans.inputs import (
    AS_OF_DATE,
    exams,
    new_output_folder,
    patients,
    uncleaned_exams,
)

HOLDOUT_START_DATE = date(2024, 7, 1)
FORECAST_START_DATE = date(2024, 10, 7)


def predict_positive_from_blood_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a positive virus test from each test day's blood count.

    Blood counts are available sooner than virus test results. The model is trained on dates before
    HOLDOUT_START_DATE and saved with its ROC AUC on the holdout set.
    """
    return train_and_score(
        exams(spark, data_dir),
        HOLDOUT_START_DATE,
        new_output_folder(spark, "virus-risk"),
    )


def cluster_patients_by_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into five clusters by their blood counts.

    Returns one row per patient with mean hemoglobin, hematocrit, leukocytes and neutrophils. The
    scaling parameters and centroids are saved so that new patients can be assigned to the same clusters.
    """
    return cluster_patients(
        uncleaned_exams(spark, data_dir), new_output_folder(spark, "lab-profiles")
    )


def analyte_age_sex_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of results on age and sex for each analyte.

    `per_year` and `male_effect` show which analytes need age- or sex-specific reference ranges.
    """
    return fit_age_sex_regression(
        patients(spark, data_dir), uncleaned_exams(spark, data_dir), AS_OF_DATE.year
    )


def impute_missing_hemoglobin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hemoglobin from the same day's hematocrit and erythrocytes.

    Every day gets an `estimate` for comparison with the `observed` value; `filled` uses the observed
    value when present. The model is trained on dates before HOLDOUT_START_DATE and saved.
    """
    output_dir = new_output_folder(spark, "hemoglobin")
    return impute_hemoglobin(
        uncleaned_exams(spark, data_dir), HOLDOUT_START_DATE, output_dir
    )


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily patient counts per origin and return them with the actuals.

    Intended for staffing and supply planning. Training uses only dates before FORECAST_START_DATE. The
    forecast error is saved alongside that of a seasonal naive baseline that repeats the last week.
    """
    return forecast_volumes(
        exams(spark, data_dir),
        FORECAST_START_DATE,
        new_output_folder(spark, "forecast"),
    )


def detect_sample_mixups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sample collections by how much better their results fit another patient than the recorded one.

    Returns one row per patient and day with a history to compare against. Top-ranked rows should be
    reviewed for sample swaps, though acute illness can look the same. Catch-all IDs are flagged, not ranked.
    """
    return rank_collections(uncleaned_exams(spark, data_dir))

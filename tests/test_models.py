"""Tests that check model inputs against reference SQL and predictions against holdout data."""

import json
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from labstrata.clinical.observations import (
    BLOOD_COUNT_ANALYTES,
    COLLECTION_DATE,
    filter_dated_exams,
)
from labstrata.models.hemoglobin import HemoglobinModel, impute_hemoglobin
from labstrata.models.lab_profiles import ANALYTES, LabProfileModel, cluster_patients
from labstrata.models.mixups import rank_collections
from labstrata.models.virus_risk import PREDICTORS, VirusRiskModel, train_and_score
from labstrata.models.volume_forecast import forecast_volumes
from labstrata.plans import inputs
from labstrata.plans.predictions import queries
from labstrata.plans.predictions.queries import FORECAST_START_DATE, HOLDOUT_START_DATE
from labstrata.plans.sql import with_common_ctes
from tests.builders import bag, exam, make_exams_df, df_from_columns
from tests.comparison import assert_matches_sql, select

PATIENT_DAY_KEY = ["id_paciente", COLLECTION_DATE]


def build_analyte_means_sql(columns):
    return ", ".join(
        f"avg(value) FILTER (de_analito = '{BLOOD_COUNT_ANALYTES[name]}') AS {name}"
        for name in columns
    )


def query_daily_means(data_dir, columns):
    query = f"SELECT id_paciente, collected_on, {build_analyte_means_sql(columns)} FROM dated_exams GROUP BY ALL"
    return pd.DataFrame(select(data_dir, query), columns=[*PATIENT_DAY_KEY, *columns])


def roc_auc(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def filter_exams_before(exams_df, cutoff_date):
    return (
        filter_dated_exams(exams_df)
        .where(col(COLLECTION_DATE) < cutoff_date)
        .drop(COLLECTION_DATE)
    )


def test_virus_risk_scores_every_labeled_patient_day_with_a_predictor(
    spark, awkward_dir
):
    scored_df = queries.predict_positive_from_blood_panel(spark, awkward_dir)
    expected_sql = f"""
        SELECT
            id_paciente, collected_on, if(collected_on < '{HOLDOUT_START_DATE}', 'train', 'test') AS split, label
        FROM (
            SELECT id_paciente, collected_on, bool_or(positive)::INTEGER AS label, {build_analyte_means_sql(PREDICTORS)}
            FROM dated_exams GROUP BY ALL
        )
        WHERE label IS NOT NULL AND coalesce({", ".join(PREDICTORS)}) IS NOT NULL"""
    in_range_df = scored_df.where("score BETWEEN 0 AND 1").drop("score")
    assert_matches_sql(in_range_df, with_common_ctes(expected_sql), awkward_dir)


def test_virus_risk_outperforms_single_analyte_baselines_on_holdout(
    spark, large_dir, tmp_path
):
    scored_df = train_and_score(
        inputs.exams(spark, large_dir), HOLDOUT_START_DATE, str(tmp_path)
    )
    holdout_pdf = (
        scored_df.where("split = 'test'")
        .toArrow()
        .to_pandas()
        .merge(query_daily_means(large_dir, PREDICTORS))
    )
    auc = roc_auc(holdout_pdf.label, holdout_pdf.score)
    for predictor in PREDICTORS:
        non_null_pdf = holdout_pdf.dropna(subset=predictor)
        assert auc > 0.5 + abs(
            roc_auc(non_null_pdf.label, non_null_pdf[predictor]) - 0.5
        )
    assert json.loads((tmp_path / "metrics.json").read_text()) == {
        "test_roc_auc": pytest.approx(auc)
    }


def test_virus_risk_falls_back_to_base_rate_for_single_class_training_data(spark):
    train_df = df_from_columns(
        spark, label=[0, 0], **dict.fromkeys(PREDICTORS, [1.0, None])
    )
    assert train_df.select(VirusRiskModel.fit(train_df).score()).first()[
        0
    ] == pytest.approx(0.25)


def test_profiles_cover_every_patient_with_all_four_analytes(spark, awkward_dir):
    clustered_df = queries.cluster_patients_by_labs(spark, awkward_dir).where(
        "cluster BETWEEN 0 AND 4"
    )
    expected_sql = f"""
        SELECT * FROM (SELECT id_paciente, {build_analyte_means_sql(ANALYTES)} FROM parsed_exams WHERE value > 0 GROUP BY ALL)
        WHERE COLUMNS(*) IS NOT NULL"""
    assert_matches_sql(
        clustered_df.drop("cluster"), with_common_ctes(expected_sql), awkward_dir
    )


def test_clusters_are_compact_and_saved_model_reproduces_assignments(
    spark, medium_dir, tmp_path
):
    clustered_df = cluster_patients(inputs.exams(spark, medium_dir), str(tmp_path))
    patients_pdf = clustered_df.withColumn(
        "again", LabProfileModel.load(spark, str(tmp_path)).cluster()
    ).toPandas()
    log_values = np.log(patients_pdf[list(ANALYTES)].to_numpy())
    features = (log_values - log_values.mean(0)) / log_values.std(0)
    cluster_ids = patients_pdf.cluster.to_numpy()
    assert (
        set(cluster_ids) == set(range(5)) and (cluster_ids == patients_pdf.again).all()
    )
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == cluster_ids).mean() >= 0.95
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.65 * (
        features**2
    ).sum()


def test_identical_profiles_form_one_cluster(spark):
    profiles_df = df_from_columns(spark, **dict.fromkeys(ANALYTES, [3.0, 3.0]))
    assert bag(profiles_df, LabProfileModel.fit(profiles_df, clusters=5).cluster()) == {
        (0,): 2
    }


def test_hemoglobin_is_estimated_for_every_patient_day_with_a_red_cell_predictor(
    spark, awkward_dir
):
    imputed_df = queries.impute_missing_hemoglobin(spark, awkward_dir)
    imputed_df = imputed_df.where(
        "estimate IS NOT NULL AND filled = coalesce(observed, estimate)"
    )
    expected_sql = """
        SELECT id_paciente, collected_on, avg(value) FILTER (de_analito = 'Hemoglobina') AS observed
        FROM dated_exams WHERE value IS NOT NULL
        GROUP BY ALL HAVING bool_or(de_analito IN ('Hematócrito', 'Eritrócitos'))"""
    assert_matches_sql(
        imputed_df.drop("estimate", "filled"),
        with_common_ctes(expected_sql),
        awkward_dir,
    )


def test_hemoglobin_holdout_error_is_no_worse_than_scaled_hematocrit_baseline(
    spark, large_dir
):
    daily_pdf = (
        queries.impute_missing_hemoglobin(spark, large_dir).toArrow().to_pandas()
    )
    daily_pdf = daily_pdf.merge(query_daily_means(large_dir, ["hematocrito"])).dropna()
    train_pdf = daily_pdf[daily_pdf[COLLECTION_DATE] < HOLDOUT_START_DATE]
    holdout_pdf = daily_pdf[daily_pdf[COLLECTION_DATE] >= HOLDOUT_START_DATE]
    baseline = (
        holdout_pdf.hematocrito * (train_pdf.observed / train_pdf.hematocrito).median()
    )
    assert (holdout_pdf.estimate - holdout_pdf.observed).abs().median() <= (
        baseline - holdout_pdf.observed
    ).abs().median()


def test_hemoglobin_estimate_is_robust_to_data_entry_errors(spark):
    panels_df = df_from_columns(
        spark, hematocrito=[420.0, 42.0, None], eritrocitos=[4.0, 40.0, 5.0]
    )
    assert set(bag(panels_df, HemoglobinModel().estimate())) == {
        (12.0,),
        (14.0,),
        (15.0,),
    }


@pytest.mark.parametrize("learn", [train_and_score, impute_hemoglobin])
def test_holdout_data_does_not_leak_into_training(spark, awkward_dir, tmp_path, learn):
    exams_df = inputs.exams(spark, awkward_dir)
    models = []
    for input_df in (exams_df, filter_exams_before(exams_df, HOLDOUT_START_DATE)):
        learn(input_df, HOLDOUT_START_DATE, str(tmp_path))
        model_json = (tmp_path / "model.json").read_text()
        models.append(
            json.loads(model_json, parse_float=lambda value: round(float(value), 6))
        )
    assert models[0] == models[1]


def test_forecasts_cover_every_recently_active_origin(spark, awkward_dir):
    forecasts_df = queries.forecast_daily_volume(spark, awkward_dir).where(
        "forecast BETWEEN 0 AND 1e9"
    )
    expected_sql = """
        SELECT de_origem, collected_on, count(DISTINCT id_paciente) AS actual
        FROM (
            SELECT DISTINCT de_origem, DATE '2024-10-07' + unnest(range(14))::INTEGER AS collected_on
            FROM dated_exams AS e WHERE e.collected_on BETWEEN '2024-09-09' AND '2024-10-06'
        )
        LEFT JOIN dated_exams USING (de_origem, collected_on) GROUP BY ALL"""
    assert_matches_sql(
        forecasts_df.drop("forecast"), with_common_ctes(expected_sql), awkward_dir
    )


def test_forecasts_outperform_seasonal_naive_baseline_without_leakage(
    spark, large_dir, tmp_path
):
    exams_df = inputs.exams(spark, large_dir)
    train_only_forecasts_df = forecast_volumes(
        filter_exams_before(exams_df, FORECAST_START_DATE),
        FORECAST_START_DATE,
        str(tmp_path),
    )
    forecasts_df = forecast_volumes(exams_df, FORECAST_START_DATE, str(tmp_path))
    assert bag(forecasts_df.drop("actual")) == bag(
        train_only_forecasts_df.drop("actual")
    )
    last_week_counts = select(
        large_dir,
        """SELECT de_origem, isodow(collected_on), count(DISTINCT id_paciente) FROM dated_exams
        WHERE collected_on BETWEEN '2024-09-30' AND '2024-10-06' GROUP BY ALL""",
    )
    baseline = {
        (origin, weekday): patient_count
        for origin, weekday, patient_count in last_week_counts
    }
    forecast_error = baseline_error = 0
    for origin, day, actual, forecast in bag(forecasts_df):
        forecast_error += abs(forecast - actual)
        baseline_error += abs(baseline.get((origin, day.isoweekday()), 0) - actual)
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert (metrics["forecast_error"], metrics["repeated_week_error"]) == pytest.approx(
        (forecast_error, baseline_error)
    )
    assert forecast_error < baseline_error


def test_january_history_affects_october_forecast(spark, tmp_path):
    recent_rows = [
        exam(dt_coleta=str(FORECAST_START_DATE - timedelta(days_ago)))
        for days_ago in range(1, 15)
    ]
    january_rows = [exam(str(i), dt_coleta="2024-01-08") for i in range(50)]

    def forecast_first_day(rows):
        forecasts_df = forecast_volumes(
            make_exams_df(spark, rows), FORECAST_START_DATE, str(tmp_path)
        )
        return (
            forecasts_df.where(forecasts_df[COLLECTION_DATE] == FORECAST_START_DATE)
            .first()
            .forecast
        )

    assert forecast_first_day(recent_rows) == pytest.approx(1, abs=0.01)
    assert forecast_first_day(recent_rows + january_rows) != pytest.approx(1, abs=0.05)


def test_swapped_samples_rank_above_data_entry_errors(spark):
    """Give each synthetic patient their own baseline values, then swap two patients' samples on one day."""
    rng = random.Random(3)
    start_date = date(2024, 1, 1)
    baselines = [
        [rng.lognormvariate(4, 0.4) for _ in BLOOD_COUNT_ANALYTES] for _ in range(40)
    ]
    rows = [
        exam("once", de_resultado=result) for result in ("1", "NaN", "<3", "-5", "0")
    ]
    for patient_id, visit in np.ndindex(40, 6):
        source_patient_id = (
            1 - patient_id if patient_id < 2 and visit == 3 else patient_id
        )
        for analyte, baseline in zip(
            BLOOD_COUNT_ANALYTES.values(), baselines[source_patient_id]
        ):
            error_factor = (
                10 if (patient_id, visit, analyte) == (5, 2, "Plaquetas") else 1
            )
            result = f"{baseline * rng.lognormvariate(0, 0.05) * error_factor:.1f}"
            collection_date = str(start_date + timedelta(visit))
            rows.append(
                exam(
                    str(patient_id),
                    dt_coleta=collection_date,
                    de_analito=analyte,
                    de_resultado=result,
                )
            )
    ranked_rows = sorted(rank_collections(make_exams_df(spark, rows)).collect())
    assert [row.suspicion_rank for row in ranked_rows] == list(range(1, 241))
    suspected_swaps = {
        (row.id_paciente, row.collected_on) for row in ranked_rows if row.score > 0
    }
    assert suspected_swaps == {("0", date(2024, 1, 4)), ("1", date(2024, 1, 4))}


def test_swaps_injected_into_realistic_data_rank_high(spark, medium_dir):
    exams_pdf = (
        filter_dated_exams(inputs.exams(spark, medium_dir)).toArrow().to_pandas()
    )
    first_visits_pdf = (
        exams_pdf[PATIENT_DAY_KEY]
        .sort_values(PATIENT_DAY_KEY)
        .drop_duplicates("id_paciente")
    )
    swaps_pdf = first_visits_pdf.sample(150, random_state=0)
    swaps_pdf = swaps_pdf.assign(
        new_id=np.roll(swaps_pdf.id_paciente, 1),
        new_day=np.roll(swaps_pdf[COLLECTION_DATE], 1),
    )
    exams_pdf = exams_pdf.merge(swaps_pdf, how="left")
    exams_pdf["id_paciente"] = exams_pdf.new_id.fillna(exams_pdf.id_paciente)
    exams_pdf["dt_coleta"] = exams_pdf.new_day.fillna(
        exams_pdf[COLLECTION_DATE]
    ).astype(str)
    ranked_pdf = (
        rank_collections(make_exams_df(spark, exams_pdf.to_dict("records")))
        .toArrow()
        .to_pandas()
    )
    is_swapped = ranked_pdf.merge(swaps_pdf, how="left").new_id.notna()
    assert is_swapped.sum() > 20 and roc_auc(is_swapped, ranked_pdf.score) > 0.8


def test_mixup_scores_are_finite_and_ranked_in_descending_order(spark, data_dir):
    ranked_df = queries.detect_sample_mixups(spark, data_dir).where("NOT shared_id")
    scores = [row.score for row in sorted(ranked_df.collect())]
    assert (
        scores and np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    )


def test_only_shared_patient_id_is_flagged_and_unranked(spark, medium_dir):
    [(shared_patient_id,)] = select(
        medium_dir, "SELECT mode(id_paciente) FROM valid_exams"
    )
    flagged_df = queries.detect_sample_mixups(spark, medium_dir).where(
        "shared_id OR suspicion_rank IS NULL"
    )
    assert set(bag(flagged_df, "id_paciente", "shared_id", "suspicion_rank")) == {
        (shared_patient_id, True, None)
    }

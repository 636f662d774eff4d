"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from labstrata.plans.catalog import QUERIES
from labstrata.session import MIN_SPLIT_SETTING, with_small_splits
from tests.builders import get_physical_plan

SINGLE_SHUFFLE_QUERIES = [
    "stage_file_routing",
    "rejected_patient_recovery",
    "masking_coverage",
    "blood_panel_wide",
    "out_of_range_rates",
    "latest_results",
    "approx_result_quantiles",
]

PATIENT_KEYED_QUERIES = [
    "layer_reconciliation",
    "orphan_exams",
    "patients_without_exams",
    "patient_key_fanout",
    "qualitative_counts_rollup",
    "weekly_positivity_by_state",
    "positivity_by_age_and_sex",
    "antibody_response",
    "days_to_negative",
    "result_jumps",
    "care_episodes",
    "early_repeat_orders",
    "analyte_age_sex_regression",
]


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_QUERIES)
def test_query_uses_single_scan_and_shuffle(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1


@pytest.mark.parametrize("name", PATIENT_KEYED_QUERIES)
def test_skewed_patient_key_is_aggregated_before_shuffle(
    spark, small_dir, no_broadcast, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    nodes = " ".join(re.findall(r"Exchange|Aggregate|FileScan", plan))
    assert "Aggregate FileScan" in nodes and "Exchange FileScan" not in nodes
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(QUERIES["days_to_negative"](spark, small_dir))
    assert "EqualTo(de_analito,COVID-19 PCR)" in plan
    assert not re.search("de_unidade|de_valor_referencia|dt_carga", plan)


def test_with_small_splits_preserves_explicit_split_size(spark):
    session = spark.newSession()
    assert with_small_splits(session).conf.get(MIN_SPLIT_SETTING) == "512k"
    session.conf.set(MIN_SPLIT_SETTING, "4m")
    assert with_small_splits(session).conf.get(MIN_SPLIT_SETTING) == "4m"


def test_query_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    original_settings = session.conf.getAll
    QUERIES["masking_coverage"](session, small_dir)
    assert session.conf.getAll == original_settings

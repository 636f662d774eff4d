"""Tests for merges, refreshes and compaction under repeated, out-of-order and interrupted runs."""

from datetime import timedelta
from math import ceil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from labstrata.hospital import STATE_EXTRACT, exams_by_patient
from labstrata.lake import publish
from labstrata.lake.compact import compact
from labstrata.lake.merge import (
    current_patients_table,
    current_results_table,
    merge_patients,
    merge_results,
)
from labstrata.lake.refresh import read_watermark, refresh_service
from labstrata.sources.storage import Storage
from labstrata.sources.tables import read_table, write_without_shuffle, write_table
from tests.builders import (
    DEFAULT_LOAD_DATE,
    bag,
    exam,
    make_exams_df,
    fail,
    patient,
    make_patients_df,
)

SERVICE_TABLE_SPEC = exams_by_patient(2024)
NEXT_LOAD_DATE = DEFAULT_LOAD_DATE + timedelta(7)


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merge_patients_is_idempotent_and_order_independent(spark, lake, order):
    latest_record = patient("a", cd_uf=None, dt_carga=NEXT_LOAD_DATE)
    tiebreak_winner = patient("b", ic_sexo="M")
    batches = [
        [patient("a"), tiebreak_winner],
        [latest_record, patient("b", ic_sexo=None), patient("c")],
    ]
    for index in order:
        merge_patients(make_patients_df(spark, batches[index]), lake)
    expected_df = make_patients_df(
        spark, [latest_record, tiebreak_winner, patient("c")]
    )
    assert bag(current_patients_table(lake).read(spark)) == bag(expected_df)


def test_single_patient_merge_rewrites_one_file_on_update_and_none_on_insert(
    spark, lake
):
    def merge_and_list_files(rows):
        merge_patients(make_patients_df(spark, rows), lake)
        return set(Storage(spark).data_files(current_patients_table(lake).path))

    initial_files = merge_and_list_files([patient(str(i)) for i in range(100)])
    files_after_insert = merge_and_list_files([patient("new")])
    assert len(initial_files) > 4 and initial_files < files_after_insert
    assert (
        len(
            files_after_insert
            - merge_and_list_files(
                [patient("new", cd_uf="RJ", dt_carga=NEXT_LOAD_DATE)]
            )
        )
        == 1
    )
    assert bag(current_patients_table(lake).read(spark), "cd_uf") == {
        ("SP",): 100,
        ("RJ",): 1,
    }


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merge_results_is_idempotent_and_order_independent(spark, lake, order):
    corrected_rows = [
        exam(de_analito=None, de_resultado=value, dt_carga=NEXT_LOAD_DATE)
        for value in "12"
    ]
    unchanged_rows = [
        exam(de_analito=""),
        exam(dt_coleta="unknown"),
        exam(dt_coleta="01/01/9999"),
    ]
    batches = [
        [exam(de_analito=None), corrected_rows[0], *unchanged_rows, *unchanged_rows],
        [corrected_rows[1]],
    ]
    for index in order:
        merge_results(make_exams_df(spark, batches[index]), lake)
    assert bag(current_results_table(lake).read(spark)) == bag(
        make_exams_df(spark, corrected_rows + unchanged_rows)
    )


def test_interrupted_or_repeated_refresh_does_not_duplicate_rows(
    spark, lake, monkeypatch
):
    exams_df = make_exams_df(
        spark,
        [
            exam(patient_id, dt_carga=load_date)
            for patient_id in "ab"
            for load_date in (DEFAULT_LOAD_DATE, NEXT_LOAD_DATE)
        ],
    )
    patients_df = make_patients_df(
        spark, [patient("a"), patient("b", dt_carga=NEXT_LOAD_DATE)]
    )

    def refresh_and_count_rows(cutoff_date):
        refresh_service(
            exams_df, patients_df, SERVICE_TABLE_SPEC, lake.service, cutoff_date
        )
        tables = (
            read_table(spark, lake.service_table(name))
            for name in (SERVICE_TABLE_SPEC.name, STATE_EXTRACT.name)
        )
        return [bag(df, "id_paciente") for df in tables]

    assert refresh_and_count_rows(DEFAULT_LOAD_DATE) == [{("a",): 1}] * 2
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publish, "write_extract", fail)
        refresh_and_count_rows(NEXT_LOAD_DATE)
    assert refresh_and_count_rows(DEFAULT_LOAD_DATE) == [{("a",): 1}] * 2
    assert (
        refresh_and_count_rows(NEXT_LOAD_DATE)
        == refresh_and_count_rows(NEXT_LOAD_DATE)
        == [{("a",): 2, ("b",): 2}] * 2
    )
    assert read_watermark(spark, SERVICE_TABLE_SPEC, lake.service) == NEXT_LOAD_DATE


def test_read_watermark_raises_for_table_without_watermark(spark, lake):
    write_table(spark.range(1), lake.service_table(SERVICE_TABLE_SPEC.name))
    with pytest.raises(ValueError, match="unknown"):
        read_watermark(spark, SERVICE_TABLE_SPEC, lake.service)


@pytest.fixture
def fragmented(spark, lake):
    """Write a fragmented table and return its path.

    The table has many files of duplicate rows, one oversized file, and tiny files in
    partitions whose values are null or need escaping.
    """
    duplicates_df = spark.range(0, 3000, numPartitions=12).select(
        lit("SP").alias("state"), lit(0).alias("n")
    )
    oversized_df = spark.range(2500, numPartitions=1).select(lit("RJ"), "id")
    tiny_df = spark.range(3, numPartitions=3).select(
        explode(lit([None, "a/b 100%"])), "id"
    )
    write_without_shuffle(
        duplicates_df.union(oversized_df).union(tiny_df),
        lake.service_table("rows"),
        ["state"],
    )
    return lake.service_table("rows")


def test_compaction_preserves_rows_and_bounds_file_size_and_count(spark, fragmented):
    expected = bag(read_table(spark, fragmented))
    initial_file_counts_df = compact(spark, fragmented, ["state"], max_file_rows=1000)
    assert dict(initial_file_counts_df.collect()) == {
        "SP": 12,
        "RJ": 1,
        None: 3,
        "a/b 100%": 3,
    }
    assert bag(read_table(spark, fragmented)) == expected
    for partition_dir in Path(fragmented).glob("state=*"):
        row_counts = [
            pq.read_metadata(file).num_rows for file in partition_dir.glob("*.parquet")
        ]
        assert max(row_counts) <= 1000 and len(row_counts) <= ceil(
            sum(row_counts) / 500
        )
    compacted_files = Storage(spark).data_files(fragmented)
    compact(spark, fragmented, ["state"], max_file_rows=1000)
    assert Storage(spark).data_files(fragmented) == compacted_files


def test_compaction_interrupted_between_renames_loses_no_data(
    spark, fragmented, monkeypatch
):
    expected = bag(read_table(spark, fragmented))
    original_move = Storage.move

    def fail_on_move_into_table(storage, source, target):
        return (
            fail()
            if target.startswith(fragmented)
            else original_move(storage, source, target)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "move", fail_on_move_into_table)
        compact(spark, fragmented, ["state"], max_file_rows=1000)
    assert bag(read_table(spark, fragmented)) == expected

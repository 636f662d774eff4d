"""Tests for shuffle volume, sorting and data transfer to Python workers. All test data is synthetic."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import broadcast, col, lit, nullif

from labstrata.clinical.timelines import latest_results
from labstrata.hospital import EXAMS, PATIENTS
from labstrata.lake.erase import erase
from labstrata.lake.merge import current_results_table, merge_results
from labstrata.lake.normalize import curate
from labstrata.lake.retract import retract_load
from labstrata.lake.star import load_star, read_star
from labstrata.operators import screening
from labstrata.operators.packing import Packing
from labstrata.plans.catalog import QUERIES
from labstrata.sources import by_path, in_place
from labstrata.sources.replay import restore_files
from labstrata.sources.tables import read_table, write_table
from labstrata.streaming import layers, matching
from labstrata.streaming.inbox import Inbox
from tests.builders import (
    DEFAULT_LOAD_DATE,
    bag,
    exam,
    make_exams_df,
    df_from_columns,
    patient,
    make_patients_df,
    get_physical_plan,
)
from tests.test_removals import SERVICE_TABLE_SPEC, build_lake

NEXT_LOAD_DATE = DEFAULT_LOAD_DATE + timedelta(7)

# The long string dominates row size, so shuffle bytes indicate how many times full rows were shuffled.
ROWS, LONG_TEXT = 200, "x" * 5_000
TOTAL_PAYLOAD_BYTES = ROWS * len(LONG_TEXT)


def build_long_text_exams(patient_id="p1"):
    return [
        exam(patient_id, de_exame=LONG_TEXT, de_analito=str(i)) for i in range(ROWS)
    ]


def measure_shuffle_bytes(df):
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_exchange_bytes(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_exchange_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_exchange_bytes(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def shuffled_by(no_broadcast, monkeypatch):
    """Return a function that runs a job and sums `measure_shuffle_bytes` over its Parquet writes."""
    original_write = DataFrameWriter.parquet

    def measure_job(job, *args):
        shuffle_sizes = []

        def measure_and_write(writer, *write_args):
            shuffle_sizes.append(measure_shuffle_bytes(writer._df))
            original_write(writer, *write_args)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", measure_and_write)
            job(*args)
        return sum(shuffle_sizes)

    return measure_job


def test_packing_round_trips_strings_byte_for_byte(spark):
    # Deliberately malformed input: the separator, the escape character, escape sequences and invalid UTF-8.
    values = [
        None,
        b"",
        b"\x1f",
        b"\x1b",
        b"\x1bs",
        b"\x1be",
        b"\x1b\x1f\x1f",
        b"\xff\xe2",
        b"\xe2\x1f",
        "é".encode(),
    ]
    pairs_df = df_from_columns(spark, a=values).crossJoin(
        df_from_columns(spark, b=values)
    )
    a = col("a").cast("string")
    b = col("b").cast("string")
    df = pairs_df.select(a.alias("a.1"), lit(1).alias("n"), b.alias("b"), a.alias("c"))
    packing = Packing.of(df, apart=[])
    restored_df = packing.unpack(packing.pack(df).repartition(2))
    binary_columns = [col(name).cast("binary") for name in ("`a.1`", "b", "c")]
    assert len(packing.pack(df).columns) == 2
    assert restored_df.dtypes == df.dtypes and bag(restored_df, *binary_columns) == bag(
        df, *binary_columns
    )


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(screening.MAX_WORDS, 2_000), (2, 20_000)]
)
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(screening, "MAX_WORDS", max_words)
    keys_df, probe_df = (
        spark.range(size).select(nullif("id", lit(0)).alias("key"))
        for size in (1_000, 20_000)
    )
    candidates, non_matches = map(
        bag, screening.KeyFilter.of(keys_df, ["key"]).split(probe_df)
    )
    assert (
        bag(keys_df) <= candidates
        and candidates + non_matches == bag(probe_df)
        and len(candidates) <= most_passing
    )


def test_removes_rows_by_position_across_file_splits_and_jobs(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(in_place, "MASKS_PER_JOB", 10)
    configure("spark.sql.files.maxPartitionBytes", "1k")
    spark.range(0, 1_500, numPartitions=3).write.option(
        "parquet.block.row.count.limit", 100
    ).parquet(f"{tmp_path}/t")
    files = sorted(map(str, tmp_path.glob("t/*.parquet")))
    delete_flag = {in_place.DELETE_FLAG_COLUMN: col("id") % 7 == 0}
    assert (
        in_place.remove_rows(
            in_place.read_files(spark, files), lambda df: df.withColumns(delete_flag)
        )
        == 3
    )
    for start, file in zip(range(0, 1_500, 500), files):
        assert [row.id for row in spark.read.parquet(file).collect()] == [
            n for n in range(start, start + 500) if n % 7
        ]


def test_retraction_does_not_shuffle_other_loads(spark, tmp_path, shuffled_by):
    lake = build_lake(
        spark,
        tmp_path,
        [*build_long_text_exams(), exam(dt_carga=NEXT_LOAD_DATE)],
        [patient(), patient("p2", dt_carga=NEXT_LOAD_DATE)],
    )
    assert (
        shuffled_by(retract_load, spark, lake, SERVICE_TABLE_SPEC, NEXT_LOAD_DATE)
        < TOTAL_PAYLOAD_BYTES / 4
    )
    assert bag(
        read_table(spark, lake.service_table(SERVICE_TABLE_SPEC.name)), "de_exame"
    ) == {(LONG_TEXT,): ROWS}


def test_erasure_does_not_shuffle_other_patients(spark, lake, shuffled_by):
    write_table(
        make_exams_df(spark, [*build_long_text_exams(), exam("gone")]).coalesce(1),
        lake.raw_table(EXAMS.name),
    )
    assert (
        shuffled_by(erase, df_from_columns(spark, id_paciente=["gone"]), lake)
        < ROWS * 20
    )
    assert bag(read_table(spark, lake.raw_table(EXAMS.name)), "id_paciente") == {
        ("p1",): ROWS
    }


def test_deduplication_shuffles_unique_exams_once(spark, lake, shuffled_by):
    inbox = Inbox(lake.raw)
    write_table(
        make_exams_df(
            spark,
            [*build_long_text_exams(), exam(dt_carga=NEXT_LOAD_DATE), exam(), exam()],
        ),
        inbox.folder(EXAMS),
    )
    assert (
        shuffled_by(layers.deduplicate_exams, spark, inbox, lake)
        < 1.25 * TOTAL_PAYLOAD_BYTES
    )
    stored_df = layers.first_arrivals(lake).read(spark)
    assert bag(stored_df, "de_exame", "dt_carga") == {
        (LONG_TEXT, DEFAULT_LOAD_DATE): ROWS,
        ("Panel", DEFAULT_LOAD_DATE): 1,
    }


def test_merge_shuffles_results_without_updates_once(spark, lake, shuffled_by):
    batch_df = make_exams_df(
        spark,
        [
            *build_long_text_exams(),
            exam(),
            exam(dt_carga=NEXT_LOAD_DATE),
            exam(dt_carga=NEXT_LOAD_DATE),
        ],
    )
    assert shuffled_by(merge_results, batch_df, lake) < 1.25 * TOTAL_PAYLOAD_BYTES
    stored_df = current_results_table(lake).read(spark)
    assert bag(stored_df, "de_exame", "dt_carga") == {
        (LONG_TEXT, DEFAULT_LOAD_DATE): ROWS,
        ("Panel", NEXT_LOAD_DATE): 1,
    }


def test_unmatched_exams_are_reported_without_a_shuffle(spark, lake, shuffled_by):
    inbox = Inbox(lake.raw)
    write_table(
        make_exams_df(spark, [*build_long_text_exams("unknown"), exam()]),
        inbox.folder(EXAMS),
    )
    write_table(make_patients_df(spark, [patient()]), inbox.folder(PATIENTS))
    inbox.advance_clock(spark, DEFAULT_LOAD_DATE + timedelta(60))
    assert (
        shuffled_by(matching.match_exams, spark, inbox, lake) < TOTAL_PAYLOAD_BYTES / 4
    )
    matches_df = read_table(spark, lake.service_table(matching.MATCHES_TABLE))
    assert bag(matches_df, "id_paciente", "patient_load") == {
        ("unknown", None): ROWS,
        ("p1", DEFAULT_LOAD_DATE): 1,
    }


def test_publish_arrivals_limits_shuffle_bytes_per_row(spark, lake, shuffled_by):
    inbox = Inbox(lake.raw)
    write_table(make_exams_df(spark, [exam()] * ROWS), inbox.folder(EXAMS))
    curate([(make_patients_df(spark, [patient()]), PATIENTS)], lake)
    assert (
        shuffled_by(layers.publish_arrivals, spark, inbox, lake, SERVICE_TABLE_SPEC)
        < ROWS * 250
    )
    assert bag(
        read_table(spark, lake.service_table(SERVICE_TABLE_SPEC.name)),
        "de_unidade",
        "cd_uf",
    ) == {("mg/dL", "SP"): ROWS}


def test_python_worker_receives_one_file_slice_per_batch(spark, tmp_path, monkeypatch):
    original_write = by_path.write_ranges

    def write_single_slices(batches):
        for batch in batches:
            if batch.num_rows > 1:
                raise MemoryError(f"{batch.num_rows} slices at once")
            yield from original_write([batch])

    monkeypatch.setattr(by_path, "write_ranges", write_single_slices)
    lines_df = df_from_columns(
        spark, line_no=list(range(40)), line_text=list(map(str, range(40)))
    )
    restore_files(lines_df, lit("a.csv"), str(tmp_path), slice_lines=2)
    assert (tmp_path / "a.csv").read_text() == "".join(f"{i}\n" for i in range(40))


def test_read_star_joins_patients_before_adding_wide_dimension_columns(
    spark, lake, configure
):
    load_star(
        make_exams_df(spark, [exam(de_exame=LONG_TEXT)] * ROWS),
        make_patients_df(spark, [patient()]),
        lake,
        "first",
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = read_star(spark, lake)
    assert measure_shuffle_bytes(joined_df) < TOTAL_PAYLOAD_BYTES / 4
    assert bag(joined_df, "de_exame", "cd_uf") == {(LONG_TEXT, "SP"): ROWS}


def test_state_extract_does_not_shuffle_exams_from_other_states(
    spark, tmp_path, shuffled_by
):
    write_table(
        make_exams_df(spark, [*build_long_text_exams("away"), exam()]),
        f"{tmp_path}/{EXAMS.name}",
    )
    write_table(
        make_patients_df(spark, [patient("away", cd_uf="RJ"), patient()]),
        f"{tmp_path}/{PATIENTS.name}",
    )
    assert (
        shuffled_by(QUERIES["publish_state_extract"], spark, str(tmp_path))
        < TOTAL_PAYLOAD_BYTES / 4
    )
    assert bag(
        QUERIES["publish_state_extract"](spark, str(tmp_path)), "id_paciente"
    ) == {("p1",): 1}


def test_latest_results_plan_has_no_sort_before_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["latest_results"](spark, small_dir))
    assert not re.search("Exchange.*Sort", plan, re.DOTALL)


def test_latest_results_preaggregate_skewed_patient_id_before_shuffle(spark):
    skewed_df = (
        spark.range(20_000)
        .crossJoin(broadcast(make_exams_df(spark, [exam("all")])))
        .drop("id")
    )
    latest_df = latest_results(
        skewed_df.union(
            make_exams_df(spark, [exam("all", dt_coleta="02/03/2024"), exam()])
        )
    )
    assert measure_shuffle_bytes(latest_df) < 20_000
    assert bag(latest_df, "id_paciente", "collected_on", "result_count") == {
        ("all", date(2024, 3, 2), 20_001): 1,
        ("p1", date(2024, 3, 1), 1): 1,
    }


@pytest.mark.parametrize(
    "name", ["stream_curate_exams", "stream_qualitative_counts", "stream_weekly_volume"]
)
def test_loads_are_replayed_without_partitioned_writes(
    spark, tmp_path, monkeypatch, name
):
    exams = [
        exam(de_resultado="negativo", dt_carga=DEFAULT_LOAD_DATE + timedelta(days))
        for days in range(3)
    ]
    write_table(make_exams_df(spark, exams), f"{tmp_path}/{EXAMS.name}")
    write_table(make_patients_df(spark, [patient()]), f"{tmp_path}/{PATIENTS.name}")
    original_partition_by = DataFrameWriter.partitionBy
    partition_columns = []

    def spy_partition_by(writer, *columns):
        partition_columns.extend(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    assert not QUERIES[name](spark, str(tmp_path)).isEmpty() and partition_columns == []

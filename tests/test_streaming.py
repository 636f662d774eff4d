"""Tests for streaming jobs: state buffered across micro-batches and behavior on batch replay."""

from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from labstrata.hospital import EXAMS, PATIENTS, STATE_EXTRACT, exams_by_patient
from labstrata.lake.normalize import curate, read_zones
from labstrata.lake.run import JobFailedError
from labstrata.sources.tables import read_table
from labstrata.streaming import ingest, layers, matching, monitors
from labstrata.streaming.inbox import Inbox
from labstrata.streaming.ingest import ingest_arrivals
from labstrata.streaming.run import run_incrementally
from labstrata.streaming.runner import handle_batches, handle_loads, checkpoint_location
from tests.builders import (
    EXAM_HEADER,
    EXAM_SCHEMA,
    DEFAULT_LOAD_DATE,
    PATIENT_HEADER,
    PATIENT_SCHEMA,
    bag,
    exam,
    fail,
    list_file_names,
    patient,
    make_patients_df,
    write_files,
)


def day(offset):
    return DEFAULT_LOAD_DATE + timedelta(offset)


@pytest.fixture
def inbox(tmp_path):
    return Inbox(str(tmp_path / "inbox"))


@pytest.fixture
def deliver(inbox):
    file_ids = count()

    def write_to_inbox(rows, spec=EXAMS):
        folder = Path(inbox.folder(spec))
        folder.mkdir(parents=True, exist_ok=True)
        schema = EXAM_SCHEMA if spec is EXAMS else PATIENT_SCHEMA
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{next(file_ids)}.parquet"
        )

    return write_to_inbox


def delete_last_checkpoint_commit(lake):
    """Simulate each job crashing after writing its last batch but before committing it to the checkpoint."""
    for commits_dir in Path(lake.control).glob("progress/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def collect_service_rows(spark, lake, table, *columns):
    return bag(read_table(spark, lake.service_table(table)), *columns)


def test_files_are_ingested_exactly_once_and_archived_by_load_date(spark, lake):
    write_files(
        f"{lake.stage}/2024-03-04",
        {"A_t.csv": ["x|old", "1|a"], "notes.txt": ["ignored"]},
    )
    ingest_arrivals(spark, lake)
    delete_last_checkpoint_commit(lake)
    write_files(
        f"{lake.stage}/2024-03-11",
        {"A_t.csv": ["new|x", "b|2"], "sub/A_t.csv": ["x", "3"]},
    )
    ingest_arrivals(spark, lake)
    ingest_arrivals(spark, lake)
    assert bag(
        read_table(spark, lake.raw_table("t")), "x", "old", "new", "dt_carga"
    ) == {
        ("1", "a", None, day(0)): 1,
        ("2", None, "b", day(7)): 1,
    }
    assert list_file_names(lake.history_folder(day(0))) == ["A_t.csv", "notes.txt"]
    assert list_file_names(lake.history_folder(day(7))) == ["A_t.csv"]


def test_each_same_day_redelivery_is_ingested_once_after_failure(
    spark, lake, monkeypatch
):
    folder = f"{lake.stage}/2024-03-04"
    name = "A_t_50%+[1].csv"
    write_files(folder, {name: ["x", "first"]})
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(ingest, "move_to_history", fail)
        ingest_arrivals(spark, lake, file_column="file_name")
    for _ in range(2):
        write_files(folder, {name: ["x", "again"]})
        ingest_arrivals(spark, lake, file_column="file_name")
    assert bag(read_table(spark, lake.raw_table("t")), "x", "file_name") == {
        ("first", name): 1,
        ("again", name): 2,
    }
    assert (
        Path(lake.history_folder(DEFAULT_LOAD_DATE), name).read_text() == "x\nagain\n"
        and list_file_names(folder) == []
    )


def test_backlog_is_split_by_max_batch_bytes(spark, inbox, lake, deliver):
    batch_sizes = []
    for _ in range(3):
        deliver([exam()])
    stream_df = Inbox(inbox.root, max_batch_bytes=1).stream(spark, EXAMS)
    handle_batches(
        stream_df,
        lake,
        "count",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert batch_sizes == [1, 1, 1]


def test_backlog_splits_on_load_boundaries_in_order_and_replays_identically(
    spark, inbox, lake, deliver
):
    def collect_batches(max_rows):
        batches = {}

        def record_batch(batch_df, batch_name):
            batches[batch_name] = bag(batch_df, "dt_carga")

        handle_loads(
            inbox.stream(spark, EXAMS, in_load_order=True),
            col("dt_carga"),
            max_rows,
            lake,
            "note",
            record_batch,
        )
        return batches

    deliver(
        [exam(dt_carga=load_date) for load_date in (None, day(14), day(14), day(14))]
    )
    deliver([exam(dt_carga=load_date) for load_date in (day(7), day(0))])
    initial_batches = collect_batches(max_rows=2)
    assert list(initial_batches.values()) == [
        {(day(0),): 1, (day(7),): 1},
        {(day(14),): 3},
        {(None,): 1},
    ]
    delete_last_checkpoint_commit(lake)
    assert collect_batches(max_rows=100) == initial_batches


def test_splitting_backlog_preserves_deduplication_and_join_results(
    spark, inbox, lake, deliver
):
    inbox.advance_clock(spark, day(99))
    deliver([exam(dt_carga=day(40)), exam()])
    deliver([patient(dt_carga=day(14))], PATIENTS)
    per_load_inbox = Inbox(inbox.root, max_batch_rows=1)
    layers.deduplicate_exams(spark, per_load_inbox, lake)
    matching.match_exams(spark, per_load_inbox, lake)
    assert bag(layers.first_arrivals(lake).read(spark), "dt_carga") == {(day(0),): 1}
    matches = collect_service_rows(
        spark, lake, matching.MATCHES_TABLE, "exam_load", "patient_load"
    )
    assert matches == {(day(0), day(14)): 1, (day(40), None): 1}


def test_incremental_run_handles_late_patients_and_schema_evolution_after_failure(
    spark, lake, monkeypatch
):
    def make_exam_line(patient_id):
        return f"{patient_id}|01/03/2024|WARD|Urina|Cor|Turvo||"

    first_delivery = {
        "A_Exames.csv": [
            EXAM_HEADER,
            make_exam_line("prompt"),
            make_exam_line("late"),
            "short",
        ],
        "A_Pacientes.csv": [PATIENT_HEADER, "prompt|F|1980|BR|SP|X|"],
    }
    second_delivery = {
        "B_Exames.csv": [
            f"{EXAM_HEADER}|NU.LOTE",
            make_exam_line("prompt") + "|7",
            make_exam_line("late") + "|7",
            "short",
        ],
        "B_Pacientes.csv": [PATIENT_HEADER, "late|F|1980|BR|SP|X|"],
    }
    write_files(f"{lake.stage}/2024-03-04", first_delivery)
    run_incrementally(spark, lake, 2024)
    write_files(f"{lake.stage}/2024-03-04", second_delivery)
    with monkeypatch.context() as patch, pytest.raises(JobFailedError):
        patch.setattr(layers, "write_tables", fail)
        run_incrementally(spark, lake, 2024)
    run_incrementally(spark, lake, 2024)
    expected = {
        (patient_id, lot): 1 for patient_id in ("prompt", "late") for lot in (None, "7")
    }
    assert (
        collect_service_rows(
            spark, lake, STATE_EXTRACT.name, "id_paciente", "`nu.lote`"
        )
        == expected
    )
    assert bag(read_zones(spark, lake, EXAMS.name), "zone") == {
        ("hot",): 4,
        ("rejected",): 1,
    }


def test_curation_keeps_valid_duplicates_and_deduplicates_rejected_rows(
    spark, inbox, lake, deliver
):
    deliver([exam(), exam(None)])
    layers.curate_arrivals(spark, inbox, lake, EXAMS)
    delete_last_checkpoint_commit(lake)
    deliver([exam(), exam(None), exam("")])
    layers.curate_arrivals(spark, inbox, lake, EXAMS)
    zone_counts = bag(read_zones(spark, lake, EXAMS.name), "zone", "id_paciente")
    assert zone_counts == {("hot", "p1"): 2, ("rejected", None): 1, ("rejected", ""): 1}


def test_replay_does_not_duplicate_published_rows_or_counts(
    spark, inbox, lake, deliver
):
    service_spec = exams_by_patient(2024)
    curate(
        [
            (
                make_patients_df(spark, [patient(), patient(), patient(cd_uf="RJ")]),
                PATIENTS,
            )
        ],
        lake,
    )
    for load_date in (day(7), day(0)):
        deliver(
            [
                exam(de_resultado="Turvo", dt_carga=load_date),
                exam("stranger", de_resultado="Turvo"),
            ]
        )
        layers.publish_arrivals(spark, inbox, lake, service_spec)
        monitors.count_qualitative(spark, inbox, lake)
        delete_last_checkpoint_commit(lake)
    assert collect_service_rows(spark, lake, service_spec.name, "cd_uf") == {
        ("SP",): 4,
        ("RJ",): 2,
    }
    assert collect_service_rows(spark, lake, STATE_EXTRACT.name, "cd_uf") == {
        ("SP",): 4
    }
    assert collect_service_rows(spark, lake, monitors.QUALITATIVE_COUNTS_TABLE) == {
        ("Glicose", 4, day(7)): 1
    }


def test_deduplication_drops_late_duplicates_and_keeps_corrections(
    spark, inbox, lake, deliver
):
    deliver([exam(de_resultado="Turvo"), exam(de_resultado="turvo ", dt_carga=day(7))])
    layers.deduplicate_exams(spark, inbox, lake)
    deliver(
        [exam(de_resultado=result, dt_carga=day(3000)) for result in ("TURVO", "Claro")]
    )
    layers.deduplicate_exams(spark, inbox, lake)
    deduplicated_rows = bag(
        layers.first_arrivals(lake).read(spark), "de_resultado", "dt_carga"
    )
    assert deduplicated_rows == {("turvo", day(0)): 1, ("claro", day(3000)): 1}


def test_unmatched_exams_are_buffered_until_join_window_expires(
    spark, inbox, lake, deliver
):
    def run_matching():
        matching.match_exams(spark, inbox, lake)
        return collect_service_rows(
            spark, lake, matching.MATCHES_TABLE, "id_paciente", "patient_load"
        )

    deliver(
        [
            exam("early"),
            exam("in time"),
            exam("too late"),
            exam("ahead", dt_carga=day(70)),
        ]
    )
    assert run_matching() == {}
    deliver([patient("early", dt_carga=day(-14))], PATIENTS)
    expected = {("early", day(-14)): 1}
    assert run_matching() == expected
    delete_last_checkpoint_commit(lake)
    deliver(
        [patient("in time", dt_carga=day(14)), patient("too late", dt_carga=day(15))],
        PATIENTS,
    )
    expected |= {("in time", day(14)): 1, ("too late", None): 1}
    assert run_matching() == expected
    inbox.advance_clock(spark, day(84))
    assert run_matching() == expected | {("ahead", None): 1}


def test_weekly_window_closes_only_after_allowed_lateness(spark, inbox, lake, deliver):
    def run_weekly_counts():
        monitors.count_weekly_volume(spark, inbox, lake)
        return collect_service_rows(spark, lake, monitors.WEEKLY_VOLUME_TABLE)

    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    sunday = "03/03/2024"
    deliver([exam(), exam(), exam(dt_coleta="01/03/2042"), exam(dt_coleta="unknown")])
    inbox.advance_clock(spark, day(26))
    assert run_weekly_counts() == {}
    deliver(
        [
            exam("p2", dt_coleta=sunday, dt_carga=day(27)),
            exam("p3", dt_coleta=sunday, dt_carga=day(28)),
        ]
    )
    inbox.advance_clock(spark, day(35))
    assert run_weekly_counts() == {("WARD", date(2024, 2, 26), 3, 2): 1}
    excluded_exams = collect_service_rows(
        spark, lake, monitors.UNTIMELY_EXAMS_TABLE, "dt_coleta"
    )
    assert excluded_exams == {("01/03/2042",): 1, ("unknown",): 1, (sunday,): 1}
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_out_of_order_result_splits_existing_status_streak(spark, inbox, lake, deliver):
    def make_pcr_exam(patient_id, day_offset, result):
        return exam(
            patient_id,
            dt_coleta=str(day(day_offset)),
            de_analito="COVID-19 PCR",
            de_resultado=result,
        )

    def run_status_tracking():
        monitors.track_test_status(spark, inbox, lake)
        return bag(monitors.patient_status_table(lake).read(spark))

    deliver(
        [
            make_pcr_exam(patient_id, offset, "Não detectado")
            for patient_id in "ab"
            for offset in (0, 9)
        ]
    )
    initial_status = ("negative", day(0), day(9), 2, 0)
    assert run_status_tracking() == {
        ("a", *initial_status): 1,
        ("b", *initial_status): 1,
    }
    delete_last_checkpoint_commit(lake)
    deliver(
        [make_pcr_exam("a", 4, "Detectado"), make_pcr_exam("a", 4, "Não detectado")]
    )
    assert run_status_tracking() == {
        ("a", "negative", day(9), day(9), 3, 2): 1,
        ("b", *initial_status): 1,
    }
    state_store_dirs = Path(
        checkpoint_location(lake, monitors.TEST_STATUS_TABLE), "state", "0"
    ).glob("[0-9]*")
    assert len(list(state_store_dirs)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

"""Queries that replay the input tables' loads, in order, through the streaming jobs.

Each job stops after every batch and resumes from its checkpoint for the next, as it would under
a scheduler.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from labstrata.hospital import EXAMS, PATIENTS
from labstrata.lake.config import LakeConfig
from labstrata.lake.normalize import read_zones
from labstrata.plans import inputs, outputs
from labstrata.plans.inputs import AS_OF_DATE, NUM_BATCHES, SERVICE_SPEC
from labstrata.sources.replay import deliver_files, deliver_loads
from labstrata.sources.scratch import scratch_folder
from labstrata.sources.storage import Storage
from labstrata.sources.tables import read_table
from labstrata.specs import TableSpec
from labstrata.streaming import layers, matching, monitors
from labstrata.streaming.inbox import Inbox
from labstrata.streaming.ingest import ingest_arrivals
from labstrata.streaming.run import run_incrementally

# Event time advances by this much after the last load, which exceeds every job's watermark delay.
QUIET_PERIOD = timedelta(days=60)

DELIVERIES_BEFORE_RESTART = 3

# Optional column that records each raw row's source file name.
FILE_COLUMN = "nm_arquivo"

Job = Callable[[SparkSession, Inbox, LakeConfig], None]


def stream_ingest_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivered file exactly once on arrival and return the raw tables.

    Unlike snapshots, the tables retain every delivery with its delivery date. A redelivered file
    name is treated as a new file.
    """
    lake = inputs.create_lake(spark)
    _replay_files(spark, data_dir, lake, ingest_arrivals)
    return outputs.read_raw_layer(spark, lake)


def ingest_same_day_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries sequentially on the same date and summarize ingestion per file name.

    A redelivered file is ingested again and overwrites its copy in that date's history folder. Returns
    one row per file name, with its target table, delivery count, total raw rows and history copy size.
    """
    lake = inputs.create_lake(spark)
    storage = Storage(spark)
    lines_df = inputs.stage_lines(spark, data_dir)
    for _, delivery_dir in deliver_files(lines_df, scratch_folder(spark)):
        for file_name in storage.listing(delivery_dir).files:
            storage.move(
                f"{delivery_dir}/{file_name}", f"{lake.stage}/{AS_OF_DATE}/{file_name}"
            )
        ingest_arrivals(spark, lake, file_column=FILE_COLUMN)
    return outputs.summarize_file_ingestion(lines_df, lake, AS_OF_DATE, FILE_COLUMN)


def stream_lake_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on delivered files as they arrive and return the service table.

    This is the incremental version of the main pipeline. Its result matches a full rebuild from
    all deliveries.
    """
    lake = inputs.create_lake(spark)
    _replay_files(
        spark, data_dir, lake, partial(run_incrementally, year=AS_OF_DATE.year)
    )
    return outputs.read_delivered_service_table(spark, lake)


def stream_curate_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate incoming exams and return the hot and rejected tables.

    The output matches `curate_exams`: rejected rows are deduplicated, even when the duplicates
    arrive in different batches.
    """
    lake = inputs.create_lake(spark)
    _replay_loads(
        spark, data_dir, lake, partial(layers.curate_arrivals, spec=EXAMS), EXAMS
    )
    return read_zones(spark, lake, EXAMS.name)


def stream_publish_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the exam stream to the stored patients table and return the service table.

    The table and its extract are updated together, and their final contents match the batch job's.
    """
    lake = inputs.create_curated_lake(spark, data_dir, PATIENTS)
    _replay_loads(
        spark,
        data_dir,
        lake,
        partial(layers.publish_arrivals, spec=SERVICE_SPEC),
        EXAMS,
    )
    return read_table(spark, lake.service_table(SERVICE_SPEC.name))


def stream_dedupe_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid exams, keeping the first arrival of each, and return the stored table.

    Sources duplicate and resend rows, which would inflate every count. A corrected result counts as
    a new row, and duplicates are detected no matter how late they arrive.
    """
    lake = inputs.create_lake(spark)
    _replay_loads(spark, data_dir, lake, layers.deduplicate_exams, EXAMS)
    return layers.first_arrivals(lake).read(spark)


def stream_exam_patient_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join exams to patient rows that arrive up to two weeks before or after them.

    Matched rows have both load dates. The patient load date is null for exams with no patient row
    within the join window.
    """
    lake = inputs.create_lake(spark)
    _replay_loads(spark, data_dir, lake, matching.match_exams, EXAMS, PATIENTS)
    return read_table(spark, lake.service_table(matching.MATCHES_TABLE))


def stream_qualitative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain single-state counts of qualitative results per analyte and return the final counts.

    This is the incremental version of the report: each batch adds to the stored counts, and
    `last_load` indicates the freshness of each count.
    """
    lake = inputs.create_curated_lake(spark, data_dir, PATIENTS)
    _replay_loads(spark, data_dir, lake, monitors.count_qualitative, EXAMS)
    return read_table(spark, lake.service_table(monitors.QUALITATIVE_COUNTS_TABLE))


def stream_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time results per origin and collection week, separating out all other results.

    A result is on time if it is loaded within 28 days of collection. This lets each weekly window be
    finalized and published once, with exact result and patient counts.
    """
    lake = inputs.create_lake(spark)
    _replay_loads(spark, data_dir, lake, monitors.count_weekly_volume, EXAMS)
    return read_table(spark, lake.service_table(monitors.WEEKLY_VOLUME_TABLE))


def stream_patient_test_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each patient's virus test status, handling late and out-of-order tests.

    Returns one row per tested patient, with the outcome of their latest test day, the date that
    status began, and the number of status changes. A day with any positive test counts as positive.
    """
    lake = inputs.create_lake(spark)
    _replay_loads(spark, data_dir, lake, monitors.track_test_status, EXAMS)
    return monitors.patient_status_table(lake).read(spark)


def _replay_loads(
    spark: SparkSession, data_dir: str, lake: LakeConfig, job: Job, *specs: TableSpec
) -> None:
    inbox = Inbox(scratch_folder(spark))
    dfs_by_folder = {
        inbox.folder(spec): inputs.table(spark, data_dir, spec.name) for spec in specs
    }
    for batch_number, cutoff in enumerate(
        deliver_loads(dfs_by_folder, NUM_BATCHES), start=1
    ):
        if batch_number == NUM_BATCHES:
            inbox.advance_clock(spark, cutoff + QUIET_PERIOD)
        job(spark, inbox, lake)


def _replay_files(
    spark: SparkSession,
    data_dir: str,
    lake: LakeConfig,
    job: Callable[[SparkSession, LakeConfig], None],
) -> None:
    """Run the job on the first DELIVERIES_BEFORE_RESTART deliveries, then resume it on the rest."""
    deliveries = deliver_files(inputs.stage_lines(spark, data_dir), lake.stage)
    for max_deliveries in (DELIVERIES_BEFORE_RESTART, None):
        if list(islice(deliveries, max_deliveries)):
            job(spark, lake)

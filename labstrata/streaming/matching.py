"""Interval join of exams with patient records loaded shortly before or after them.

Weeks of full exam rows must be buffered until their patients arrive. A stream-stream join would write
each one to the state store and later evict it, and would skew all rows of a placeholder ID into one
partition. Instead, pending rows are kept in two Parquet tables and each micro-batch runs one salted batch join.
"""

from dataclasses import astuple, dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, greatest, lit, when

from labstrata.hospital import EXAMS, PATIENT_ID, PATIENTS
from labstrata.lake.config import LakeConfig
from labstrata.operators.joins import EntityLookup
from labstrata.operators.shapes import union_by_name
from labstrata.sources.changes import apply_once
from labstrata.sources.scratch import release_materialized, materialize
from labstrata.sources.storage import Storage
from labstrata.sources.tables import table_exists, read_table, write_tables
from labstrata.specs import LOAD_DATE
from labstrata.streaming.inbox import Inbox
from labstrata.streaming.runner import handle_loads

MATCHES_TABLE = "exam_patient_matches"
PENDING_EXAMS_TABLE = "exam_patient_matches_waiting_exams"
PENDING_PATIENTS_TABLE = "exam_patient_matches_waiting_patients"

EXAM_COLUMNS = (
    PATIENT_ID,
    "dt_coleta",
    "de_exame",
    "de_analito",
    "de_resultado",
    "exam_load",
)
PATIENT_COLUMNS = (PATIENT_ID, "patient_load", "cd_uf")

_PROGRESS_FILE = f"{MATCHES_TABLE}/_progress.json"
_MIN_LOAD_DATE = date(1600, 1, 1)


@dataclass(frozen=True)
class _Progress:
    """Per-stream watermarks: the earliest load date for which each stream may still deliver rows."""

    exams: date = _MIN_LOAD_DATE
    patients: date = _MIN_LOAD_DATE

    def after(self, batch: DataFrame) -> "_Progress":
        clock_watermark = date_add(F.max("complete_through"), 1)
        exam_watermark = greatest(lit(self.exams), F.max("exam_load"), clock_watermark)
        patient_watermark = greatest(
            lit(self.patients), F.max("patient_load"), clock_watermark
        )
        return _Progress(*batch.agg(exam_watermark, patient_watermark).first())


def match_exams(
    spark: SparkSession, inbox: Inbox, lake: LakeConfig, max_days_apart: int = 14
) -> None:
    """Join each exam with every record of its patient loaded within `max_days_apart` days of it.

    A match is appended as soon as both rows have arrived. An unmatched exam is appended with null
    patient columns once a match is no longer possible. Both tables must arrive in load order, but
    either may lag behind the other, and a load may span multiple micro-batches.
    """
    exams, patients = (
        inbox.valid_rows(spark, spec, in_load_order=True).withColumnRenamed(
            LOAD_DATE, load_column
        )
        for spec, load_column in ((EXAMS, "exam_load"), (PATIENTS, "patient_load"))
    )
    stream_df = union_by_name(
        [
            exams.select(*EXAM_COLUMNS),
            patients.select(*PATIENT_COLUMNS),
            inbox.ticks(spark),
        ]
    )

    def process_batch(batch: DataFrame, name: str) -> None:
        stage_changes = partial(
            _stage_batch, batch, lake.service, timedelta(max_days_apart)
        )
        apply_once(batch.sparkSession, lake.service, name, stage_changes)

    load_date = coalesce("exam_load", "patient_load", "complete_through")
    handle_loads(
        stream_df, load_date, inbox.max_batch_rows, lake, MATCHES_TABLE, process_batch
    )


def _stage_batch(
    batch: DataFrame, service: str, reach: timedelta, staging: str
) -> list[str]:
    """Stage the batch's output and the rows still pending, and return the files they replace."""
    storage = Storage(batch.sparkSession)
    saved_watermarks = storage.read_note(f"{service}/{_PROGRESS_FILE}") or []
    progress = _Progress(*map(date.fromisoformat, saved_watermarks)).after(batch)

    new_exams = batch.dropna(subset="exam_load").select(*EXAM_COLUMNS)
    new_patients = batch.dropna(subset="patient_load").select(*PATIENT_COLUMNS)
    exams = _union_with_pending(
        new_exams, f"{service}/{PENDING_EXAMS_TABLE}", "new_exam"
    )
    patients = materialize(
        _union_with_pending(
            new_patients, f"{service}/{PENDING_PATIENTS_TABLE}", "new_patient"
        )
    )

    tables = _resolve_matches(exams, patients, progress, reach)
    write_tables({f"{staging}/{table}": df for table, df in tables.items()})
    storage.write_note(
        f"{staging}/{_PROGRESS_FILE}",
        [watermark.isoformat() for watermark in astuple(progress)],
    )
    release_materialized(patients)
    return [
        f"{table}/{file}"
        for table in (PENDING_EXAMS_TABLE, PENDING_PATIENTS_TABLE)
        for file in storage.data_files(f"{service}/{table}")
    ]


def _resolve_matches(
    exams: DataFrame, patients: DataFrame, progress: _Progress, reach: timedelta
) -> dict[str, DataFrame]:
    """Return the rows to append to the matches table and the new contents of both pending tables."""
    exam_load = col("exam_load")
    patient_load = col("patient_load")
    exam_cutoff = progress.patients - reach
    is_exam_pending = exam_load >= exam_cutoff
    # Retain a patient row while any pending or future exam can still fall within its join window.
    is_patient_pending = patient_load >= min(exam_cutoff, progress.exams) - reach

    within_window = F.abs(datediff(exam_load, patient_load)) <= reach.days
    joined_df = EntityLookup(patients, [PATIENT_ID], selective=True, packed=True).join(
        exams, "left", within_window
    )
    should_emit = when(patient_load.isNull(), ~is_exam_pending).otherwise(
        col("new_exam") | col("new_patient")
    )
    return {
        MATCHES_TABLE: joined_df.filter(should_emit).drop("new_exam", "new_patient"),
        PENDING_EXAMS_TABLE: exams.filter(is_exam_pending).drop("new_exam"),
        PENDING_PATIENTS_TABLE: patients.filter(is_patient_pending).drop("new_patient"),
    }


def _union_with_pending(new_df: DataFrame, path: str, flag_column: str) -> DataFrame:
    """Union new rows with the pending table, setting `flag_column` to true for the new rows only."""
    flagged_df = new_df.withColumn(flag_column, lit(True))
    if not table_exists(flagged_df.sparkSession, path):
        return flagged_df
    return flagged_df.unionByName(
        read_table(flagged_df.sparkSession, path).withColumn(flag_column, lit(False))
    )

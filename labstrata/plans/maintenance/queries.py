"""Merge, refresh, compaction, history, repair and deletion jobs, run over the input tables' loads."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, date_format, format_string

from labstrata.hospital import EXAMS, PATIENT_ID, PATIENTS, TABLES
from labstrata.lake.compact import compact, count_files_per_partition
from labstrata.lake.config import LakeConfig
from labstrata.lake.erase import erase
from labstrata.lake.history import build_patient_versions, with_patient_as_of
from labstrata.lake.merge import (
    current_patients_table,
    current_results_table,
    merge_patients,
    merge_results,
)
from labstrata.lake.publish import publish, service_rows
from labstrata.lake.refresh import refresh_service
from labstrata.lake.repair import repair_exams
from labstrata.lake.retract import retract_load
from labstrata.lake.star import DIMENSIONS, load_star, read_star
from labstrata.operators.curation import valid_rows
from labstrata.operators.joins import join_group_aggregates
from labstrata.plans import inputs
from labstrata.plans.inputs import NUM_BATCHES, SERVICE_SPEC
from labstrata.sources.replay import compute_load_cutoffs, restore_files, split_loads
from labstrata.sources.tables import append_table, read_table, write_table
from labstrata.specs import LOAD_DATE, TableSpec

# The first merge batch creates the table; the second performs both inserts and updates.
MERGE_BATCHES = 2

# The first date is the cutoff for the initial publish; later dates are incremental refresh cutoffs.
REFRESH_DATES = (date(2024, 10, 7), date(2024, 10, 14))

FAULTY_LOADS = (date(2024, 4, 29), date(2024, 8, 19))


def upsert_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert patient loads in batches and return the current row for each patient.

    Joining exams to this table causes no fan-out. The valid row from the latest load replaces the
    entire existing row, and later invalid rows are ignored.
    """
    lake = inputs.create_lake(spark)
    for batch_df in _split_valid_batches(spark, data_dir, PATIENTS, MERGE_BATCHES):
        merge_patients(batch_df, lake)
    return current_patients_table(lake).read(spark)


def merge_exam_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exam loads in batches so that redelivered results replace earlier ones.

    A measurement is keyed by patient, date, origin, exam and analyte. Returns the distinct rows
    from each measurement's latest load.
    """
    lake = inputs.create_lake(spark)
    for batch_df in _split_valid_batches(spark, data_dir, EXAMS, MERGE_BATCHES):
        merge_results(batch_df, lake)
    return current_results_table(lake).read(spark)


def service_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the service table up to a cutoff date, then add later loads in two incremental refreshes.

    Only missing rows are written. The final table matches a full rebuild, even when patient rows
    arrive after their exams.
    """
    lake = inputs.create_lake(spark)
    exams_df = inputs.exams(spark, data_dir)
    patients_df = inputs.patients(spark, data_dir)
    [last_load_date] = compute_load_cutoffs(
        [inputs.table(spark, data_dir, name) for name in TABLES], batches=1
    )
    for cutoff in (*REFRESH_DATES, last_load_date):
        refresh_service(exams_df, patients_df, SERVICE_SPEC, lake.service, cutoff)
    return read_table(spark, lake.service_table(SERVICE_SPEC.name))


def compact_service_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the service table in batches, compact it, and return partition statistics.

    Every append adds a small file to each partition, which slows reads. Returns one row per country
    and state, with row and patient counts and the file counts before and after compaction.
    """
    path = inputs.create_lake(spark).service_table(SERVICE_SPEC.name)
    partition_cols = SERVICE_SPEC.partition_by
    patients_df = inputs.patients(spark, data_dir)
    for batch_id, batch_df in enumerate(
        _split_valid_batches(spark, data_dir, EXAMS, NUM_BATCHES)
    ):
        append_table(
            service_rows(batch_df, patients_df, SERVICE_SPEC),
            path,
            f"batch-{batch_id}",
            partition_cols,
        )
    before_df = compact(spark, path, partition_cols)
    compacted_df = read_table(spark, path)
    after_df = count_files_per_partition(
        compacted_df, partition_cols
    ).withColumnRenamed("files", "files_after")
    stats_df = compacted_df.groupBy(*partition_cols).agg(
        count("*").alias("row_count"), count_distinct(PATIENT_ID).alias("patients")
    )
    return join_group_aggregates(
        join_group_aggregates(stats_df, before_df, partition_cols),
        after_df,
        partition_cols,
    )


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each patient's version history with validity intervals (SCD Type 2).

    A version is valid from the load that introduced its attributes until the load that changed any
    of them. A patient's intervals have no overlaps or gaps.
    """
    path = inputs.create_lake(spark).curated_table(PATIENTS.name, "history")
    write_table(build_patient_versions(inputs.patients(spark, data_dir)), path)
    return read_table(spark, path)


def exams_with_patient_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid exam to its patient's state as of the exam's load date.

    Unlike the service join, this point-in-time join neither drops nor duplicates exams, and later
    address changes don't affect earlier rows. Patient columns are null if not yet known at that date.
    """
    return with_patient_as_of(
        inputs.exams(spark, data_dir), inputs.patients(spark, data_dir)
    )


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema in batches and return the fact table joined to its dimensions.

    Returns exactly one row per valid exam. The patient, origin and test surrogate keys are stable, so
    reports can store them. Patient attributes hold the latest values, or null if not yet known.
    """
    lake = inputs.create_lake(spark)
    cutoffs = compute_load_cutoffs(
        [inputs.table(spark, data_dir, name) for name in TABLES], MERGE_BATCHES
    )
    exams, patients = (
        split_loads(reader(spark, data_dir), cutoffs)
        for reader in (inputs.exams, inputs.patients)
    )
    for batch_id, batch_dfs in enumerate(zip(exams, patients)):
        load_star(*batch_dfs, lake, f"batch-{batch_id}")
    keys = [dimension.key for dimension in DIMENSIONS]
    attributes = ["ic_sexo", "aa_nascimento", "cd_pais", "cd_uf"]
    return read_star(spark, lake).select(*keys, *EXAMS.columns, LOAD_DATE, *attributes)


def repair_rejected_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess and return all quarantined exams, imputing missing values where that makes a row valid.

    A missing origin is inferred from the patient's valid exams on the same day, and a missing exam name
    from valid exams of the same analyte, if at least 90% agree. `repaired` rows are also stored separately.
    """
    return repair_exams(spark, inputs.create_curated_lake(spark, data_dir, EXAMS))


def retract_faulty_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake from all loads, roll back two faulty loads, and return the service table.

    Every layer then matches a rebuild without those loads, but only the affected files are
    rewritten. Exams redelivered in a good load are retained.
    """
    lake = _create_published_lake(spark, data_dir)
    for load_date in FAULTY_LOADS:
        retract_load(spark, lake, SERVICE_SPEC, load_date)
    return read_table(spark, lake.service_table(SERVICE_SPEC.name))


def erase_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake and its history, erase patients who withdrew consent, and return an audit report.

    Returns one row per dataset, with row counts before and after erasure, the remaining IDs, and
    the number of files rewritten.
    """
    lake = _create_published_lake(spark, data_dir)
    root, prefix = posixpath.split(lake.history)
    path = format_string(
        f"{prefix}-%s/%s", date_format("delivered_on", "yyyyMMdd"), "file_name"
    )
    restore_files(inputs.stage_lines(spark, data_dir), path, root)
    return erase(inputs.table(spark, data_dir, "erasure_requests"), lake)


def _create_published_lake(spark: SparkSession, data_dir: str) -> LakeConfig:
    lake = inputs.create_normalized_lake(spark, data_dir)
    publish(spark, lake, SERVICE_SPEC)
    return lake


def _split_valid_batches(
    spark: SparkSession, data_dir: str, spec: TableSpec, batches: int
) -> list[DataFrame]:
    raw_df = inputs.table(spark, data_dir, spec.name)
    return split_loads(
        valid_rows(raw_df, spec), compute_load_cutoffs([raw_df], batches)
    )

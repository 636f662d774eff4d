"""Queries that run the ingest, normalize, publish and report jobs, individually and end to end."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, format_string, lit

from labstrata.hospital import EXAMS, PATIENT_ID, PATIENTS, STATE_EXTRACT, TABLES
from labstrata.lake.config import HOT, REJECTED, LakeConfig
from labstrata.lake.ingest import (
    NoInputError,
    ingest_archives,
    ingest_stage,
    raw_status,
)
from labstrata.lake.normalize import read_zones
from labstrata.lake.publish import publish, service_rows, write_extract
from labstrata.lake.report import report
from labstrata.lake.run import run_from_archives, run_from_stage
from labstrata.operators.shapes import union_by_name
from labstrata.plans import inputs, outputs
from labstrata.plans.inputs import AS_OF_DATE, SERVICE_SPEC
from labstrata.sources.archives import read_archives
from labstrata.sources.files import write_whole_files
from labstrata.sources.replay import deliver_files
from labstrata.sources.scratch import materialize, scratch_folder
from labstrata.sources.stage import claim_files, move_to_history
from labstrata.sources.storage import Storage
from labstrata.sources.tables import read_table
from labstrata.specs import LOAD_DATE, CleanText, ServiceSpec, TableSpec

log = logging.getLogger(__name__)

ORDERS_BY_CUSTOMER = ServiceSpec(
    name="orders_by_customer",
    facts=TableSpec(
        name="orders",
        cleaning={"o_orderpriority": CleanText()},
        required=("o_custkey", "o_orderdate", "o_orderpriority"),
    ),
    fact_key="o_custkey",
    entities=TableSpec(name="customer", required=("c_name", "c_nationkey")),
    entity_key="c_custkey",
    partition_by=("c_nationkey", "c_mktsegment"),
    dropped=("o_orderdate", "c_acctbal"),
)


def lake_run_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the uploaded archives and return the service table.

    This is the lake's main pipeline: ingest, normalize and publish, each reading the previous step's
    output. Each row is a valid exam joined to a valid patient row. Raw tables without curation rules
    are loaded but not curated, so an unexpected file doesn't block the run.
    """
    lake = inputs.create_lake(spark)
    run_from_archives(
        inputs.source_zips(spark, data_dir), lake, AS_OF_DATE, strict=False
    )
    return outputs.read_delivered_service_table(spark, lake)


def lake_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run on staged files after one table is curated, resume it, and return the report.

    The files have already left the staging folder when the run stops, so it can only resume from
    its journal. The per-analyte counts match those of an uninterrupted run.
    """
    lake = inputs.create_staged_lake(spark, data_dir)
    run_from_stage(
        spark, lake, AS_OF_DATE, strict=False, stop_after=f"normalize {EXAMS.name}"
    )
    run_from_stage(spark, lake, AS_OF_DATE, strict=False)
    return report(spark, lake.service).drop("count_rank")


def ingest_archives_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV members of the uploaded archives and return the raw tables.

    Each row is one delivered record, as strings, tagged with its `table_name`. Columns missing from
    the source file are null. Corrupt archives are reported and produce no rows; duplicate uploads
    are ingested again.
    """
    lake = inputs.create_lake(spark)
    ingest_archives(inputs.source_zips(spark, data_dir), lake, AS_OF_DATE)
    return outputs.read_raw_layer(spark, lake)


def ingest_stage_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file's latest delivery from a staging folder and return the raw tables.

    The recorded lines are first written out as files. Parsing is permissive so that no record is
    dropped: short lines are padded, long lines are truncated, and repeated headers are kept as records.
    """
    lake = inputs.create_staged_lake(spark, data_dir)
    ingest_stage(spark, lake, AS_OF_DATE)
    return outputs.read_raw_layer(spark, lake)


def ingest_archives_with_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest zip archives and standalone staged files in one run and return the raw tables.

    The uploads are first written out as zip files and then streamed by path, so they can be of any
    size. An archive member takes precedence over a staged file with the same name.
    """
    lake = inputs.create_staged_lake(spark, data_dir)
    storage = Storage(spark)
    archive_dir = storage.qualified(scratch_folder(spark))
    path = format_string("%s/%d.zip", lit(archive_dir), "archive_id")
    write_whole_files(
        inputs.source_zips(spark, data_dir).select(path.alias("path"), "zip_bytes")
    )
    ingest_stage(spark, lake, AS_OF_DATE, archives=read_archives(spark, archive_dir))
    return outputs.read_raw_layer(spark, lake)


def raw_snapshot_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery on its delivery date and return the raw layer's status after each run.

    Returns one row per `run_date` and raw table, with the snapshot's load date, source file count
    and row count. A table that receives no files keeps its previous snapshot.
    """
    lake = inputs.create_lake(spark)
    status_dfs = [
        raw_status(spark, lake).select(lit(None).cast("date").alias("run_date"), "*")
    ]
    for run_date, folder in deliver_files(
        inputs.stage_lines(spark, data_dir), lake.stage
    ):
        try:
            ingest_stage(spark, lake.with_stage(folder), run_date)
        except NoInputError as error:
            log.warning("Nothing is loaded on %s: %s", run_date, error)
            move_to_history(
                spark, claim_files(spark, folder), lake.history_folder(run_date)
            )
        status_dfs.append(
            materialize(
                raw_status(spark, lake).select(lit(run_date).alias("run_date"), "*")
            )
        )
    return union_by_name(status_dfs)


def normalize_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every table in the raw layer and return audit metrics for each output zone.

    Returns one row per table and zone, with its row count, distinct patient ID count and latest
    load date.
    """
    lake = inputs.create_normalized_lake(spark, data_dir)
    return union_by_name(
        read_table(spark, lake.curated_table(name, zone)).select(
            lit(name).alias("table_name"),
            lit(zone).alias("zone"),
            count("*").alias("row_count"),
            count_distinct(PATIENT_ID).alias("patient_ids"),
            F.max(LOAD_DATE).alias("last_load"),
        )
        for name in TABLES
        for zone in (HOT, REJECTED)
    )


def curate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask placeholders in patient rows and return the written hot and rejected zones.

    A patient row is `hot` if it has an ID, birth year, country and municipality. Hot rows retain
    duplicates; rejected rows are deduplicated and quarantined.
    """
    return read_zones(
        spark, inputs.create_curated_lake(spark, data_dir, PATIENTS), PATIENTS.name
    )


def curate_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean exam results and return the written hot and rejected zones.

    Results are lowercased and their whitespace is normalized so that equivalent text compares equal.
    An exam is `hot` if it has an ID, date, origin, exam name and result; all other rows are
    deduplicated and quarantined.
    """
    return read_zones(
        spark, inputs.create_curated_lake(spark, data_dir, EXAMS), EXAMS.name
    )


def publish_exams_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate and join exams and patients, then publish the result partitioned by country and state.

    The table is denormalized so analysts get sex, location and age without a join. Exams without a
    valid patient are dropped, and multiple rows for a patient fan out that patient's exams.
    """
    return _curate_and_publish(spark, data_dir, SERVICE_SPEC)


def publish_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate and publish the typed `orders` and `customer` tables using only their specs.

    Returns valid orders joined to valid customers. No table-specific code is needed, and numeric
    types are preserved, including in partition columns.
    """
    return _curate_and_publish(spark, data_dir, ORDERS_BY_CUSTOMER)


def publish_state_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return only the single-state extract used by analysts.

    The extract contains the service rows whose state is exactly `SP`. It is unpartitioned so that
    tools without partition discovery see every column.
    """
    return read_table(
        spark,
        _create_lake_with_extract(spark, data_dir).service_table(STATE_EXTRACT.name),
    )


def report_qualitative_by_analyte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualitative results per analyte in the published extract, most frequent first.

    Shows which analytes are reported as text rather than numbers. Tied counts share a rank.
    """
    return report(spark, _create_lake_with_extract(spark, data_dir).service)


def _create_lake_with_extract(spark: SparkSession, data_dir: str) -> LakeConfig:
    lake = inputs.create_lake(spark)
    patients_df = inputs.patients(spark, data_dir).filter(
        col(STATE_EXTRACT.column) == STATE_EXTRACT.value
    )
    service_df = service_rows(
        inputs.exams(spark, data_dir), patients_df, SERVICE_SPEC, selective=True
    )
    write_extract(service_df, STATE_EXTRACT, lake.service)
    return lake


def _curate_and_publish(
    spark: SparkSession, data_dir: str, spec: ServiceSpec
) -> DataFrame:
    lake = inputs.create_curated_lake(spark, data_dir, spec.facts, spec.entities)
    publish(spark, lake, spec)
    return read_table(spark, lake.service_table(spec.name))

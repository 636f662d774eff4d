"""Input tables and as-of dates for the built-in queries.

A data directory stores each table as `NAME.parquet` or, as in a lake's raw layer, as `NAME`:

    pacientes, exames   raw tables, including load dates
    stage_lines         delivered files: file_name, delivered_on, line_no, line_text
    source_zips         uploaded archives: archive_id, archive_name, delivered_on, zip_bytes
    erasure_requests    consent withdrawals: id_paciente
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labstrata.hospital import EXAMS, PATIENTS, TABLES, exams_by_patient
from labstrata.lake.config import LakeConfig
from labstrata.lake.normalize import curate, normalize
from labstrata.operators.curation import is_valid, valid_rows
from labstrata.quality.deliveries import latest_deliveries
from labstrata.sources.replay import restore_files
from labstrata.sources.scratch import new_scratch_folder
from labstrata.sources.storage import Storage
from labstrata.sources.tables import write_tables
from labstrata.specs import TableSpec

log = logging.getLogger(__name__)

AS_OF_DATE = date(2024, 10, 22)
SERVICE_SPEC = exams_by_patient(AS_OF_DATE.year)

# Number of batches the loads are split into for incremental jobs.
NUM_BATCHES = 3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    path = f"{data_dir}/{name}"
    return spark.read.parquet(
        f"{path}.parquet" if Storage(spark).exists(f"{path}.parquet") else path
    )


def raw_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw patients table."""
    return table(spark, data_dir, PATIENTS.name)


def raw_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw exams table."""
    return table(spark, data_dir, EXAMS.name)


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid patient rows with placeholders masked."""
    return valid_rows(raw_patients(spark, data_dir), PATIENTS)


def exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid exam rows with cleaning rules applied."""
    return valid_rows(raw_exams(spark, data_dir), EXAMS)


def uncleaned_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid exam rows without cleaning, which is unnecessary when only numeric results are read."""
    raw_df = raw_exams(spark, data_dir)
    return raw_df.filter(is_valid(raw_df, EXAMS))


def stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded lines of all delivered files."""
    return table(spark, data_dir, "stage_lines")


def source_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of uploaded archives."""
    return table(spark, data_dir, "source_zips")


def new_output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new output folder for a single query run."""
    folder = new_scratch_folder(spark, purpose)
    log.info("Writing to %s", folder)
    return folder


def create_lake(spark: SparkSession) -> LakeConfig:
    """Create an empty lake for a single query run."""
    return LakeConfig.under(new_output_folder(spark, "lake"))


def create_staged_lake(spark: SparkSession, data_dir: str) -> LakeConfig:
    """Create a lake with the latest delivery of each recorded file in its staging folder."""
    lake = create_lake(spark)
    restore_files(
        latest_deliveries(stage_lines(spark, data_dir)), col("file_name"), lake.stage
    )
    return lake


def create_curated_lake(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> LakeConfig:
    """Create a lake with the given input tables already curated."""
    lake = create_lake(spark)
    curate([(table(spark, data_dir, spec.name), spec) for spec in specs], lake)
    return lake


def create_normalized_lake(spark: SparkSession, data_dir: str) -> LakeConfig:
    """Create a lake, write patients and exams to its raw layer, and curate them."""
    lake = create_lake(spark)
    write_tables(
        {lake.raw_table(name): table(spark, data_dir, name) for name in TABLES}
    )
    normalize(spark, lake)
    return lake

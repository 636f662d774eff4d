"""Incremental, exactly-once ingestion of stage files.

Senders deliver into one subfolder per day, `STAGE/yyyy-MM-dd/`. A reused file name is treated as a new
file, even on the same day. Files must be delivered atomically, for example by renaming them into the folder.
"""

import posixpath
import re
from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from labstrata.concurrency import run_concurrently
from labstrata.hospital import TABLES
from labstrata.lake.config import LakeConfig, safe_folder_name
from labstrata.lake.ingest import raw_rows, route_files
from labstrata.operators.shapes import union_by_name
from labstrata.sources.changes import apply_once
from labstrata.sources.stage import (
    CLAIM_PREFIX,
    DAY_FOLDER_PATTERN,
    StageFile,
    claim_files,
    original_file_name,
    move_to_history,
)
from labstrata.sources.storage import Storage
from labstrata.sources.tables import table_exists, read_table, write_table
from labstrata.specs import LOAD_DATE, TableSpec
from labstrata.streaming.inbox import UNLIMITED_FILE_AGE
from labstrata.streaming.runner import handle_batches

MAX_FILES_PER_BATCH = 10_000


def ingest_arrivals(
    spark: SparkSession,
    lake: LakeConfig,
    specs: Mapping[str, TableSpec] = TABLES,
    file_column: str | None = None,
) -> None:
    """Append new files to their raw tables with the delivery date as load date, then move them to history.

    Only file paths are streamed: a streaming CSV source has a fixed schema, whereas each micro-batch
    can parse its files using their own headers. The file source processes a path only once, so each
    file is first renamed to a unique path.

    Args:
        file_column: name of an optional extra column holding each row's source file name.
    """
    storage = Storage(spark)
    storage.make_folder(lake.stage)
    for folder in storage.listing(lake.stage).folders:
        if re.fullmatch(DAY_FOLDER_PATTERN, folder):
            claim_files(spark, f"{lake.stage}/{folder}", free_names=True)
    claimed_path_pattern = rf"\A\Q{storage.qualified(lake.stage)}\E/{DAY_FOLDER_PATTERN}/{CLAIM_PREFIX}[^/]+\z"
    paths_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            recursiveFileLookup=True,
            maxFileAge=UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=MAX_FILES_PER_BATCH,
        )
        .load(lake.stage)
        .select("path")
        .filter(col("path").rlike(claimed_path_pattern))
    )
    metadata_columns = {
        LOAD_DATE: regexp_extract("file", f"/({DAY_FOLDER_PATTERN})/[^/]+$", 1).cast(
            "date"
        )
    }
    if file_column:
        metadata_columns[file_column] = original_file_name(col("file"))
    handle_batches(
        paths_df, lake, "ingest", partial(_load_batch, lake, specs, metadata_columns)
    )


def _load_batch(
    lake: LakeConfig,
    specs: Mapping[str, TableSpec],
    stamps: Mapping[str, Column],
    batch: DataFrame,
    name: str,
) -> None:
    spark = batch.sparkSession
    files = [StageFile(row.path) for row in batch.collect()]
    files_by_table = route_files(files)

    def stage_table(staging: str, table: str) -> None:
        raw_df = raw_rows(spark, files_by_table[table], specs.get(table), **stamps)
        if table_exists(spark, lake.raw_table(table)):
            # Preserve existing table columns that are missing from this batch's files.
            raw_df = union_by_name(
                [read_table(spark, lake.raw_table(table)).filter(lit(False)), raw_df]
            )
        write_table(raw_df, f"{staging}/{safe_folder_name(table)}")

    def stage_changes(staging: str) -> None:
        run_concurrently(
            spark, [partial(stage_table, staging, table) for table in files_by_table]
        )

    apply_once(spark, lake.raw, name, stage_changes)
    files_by_date = defaultdict(list)
    for file in files:
        files_by_date[posixpath.basename(posixpath.dirname(file.path))].append(file)
    for delivery_date, delivered_files in files_by_date.items():
        move_to_history(
            spark,
            delivered_files,
            lake.history_folder(date.fromisoformat(delivery_date)),
        )

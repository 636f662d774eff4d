"""Erasure of patient data from the lake's layers and history after consent is withdrawn."""

import logging
import posixpath
import re
from collections import defaultdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    split,
    substring,
)

from labstrata import dialect
from labstrata.concurrency import run_concurrently
from labstrata.functions.lines import unquote, strip_carriage_return
from labstrata.functions.text import normalize_for_matching
from labstrata.hospital import PATIENT_ID
from labstrata.lake.config import LakeConfig
from labstrata.operators.joins import EntityLookup
from labstrata.sources.archives import UPLOADS, ZIP_FILES
from labstrata.sources.files import assign_line_numbers, read_raw_lines
from labstrata.sources.in_place import DELETE_FLAG_COLUMN, read_files, remove_rows
from labstrata.sources.replay import restore_files
from labstrata.sources.scratch import release_materialized, materialize, scratch_folder
from labstrata.sources.storage import Storage, map_concurrently
from labstrata.sources.tables import SCHEMA_FILE, STREAM_METADATA_DIR

log = logging.getLogger(__name__)

HISTORY = "history"

_LINE_KEY = ["path", "line_no"]


class ErasureResult(NamedTuple):
    """A dataset's counts before and after erasure, read from storage. `ids_after` is None for history."""

    dataset: str
    rows_before: int
    rows_after: int
    ids_after: int | None
    files_before: int
    files_changed: int


def erase(requests: DataFrame, lake: LakeConfig) -> DataFrame:
    """Delete the rows and history lines of the requested IDs, ignoring case and surrounding spaces.

    Covers every raw, curated and service Parquet table with a patient ID column, including copies
    superseded by updates. Only files containing a requested patient are rewritten, each in place,
    so an interrupted erasure can safely be rerun.

    Zip archives in history and data that streaming jobs store in their own formats can't be
    rewritten; their folders are logged for manual cleanup.

    Returns one `ErasureResult` row per dataset.
    """
    spark = requests.sparkSession
    storage = Storage(requests.sparkSession)
    ids = (
        requests.select(normalize_for_matching(col(PATIENT_ID)).alias("_id"))
        .filter(col("_id") != "")
        .distinct()
    )
    requested = EntityLookup(
        materialize(ids.withColumn(DELETE_FLAG_COLUMN, lit(True))),
        ["_id"],
        selective=True,
    )

    def flag_for_deletion(df: DataFrame) -> DataFrame:
        return requested.join(
            df.withColumn("_id", normalize_for_matching(col(PATIENT_ID)))
        )

    def erase_table(dataset: str, files: list[str]) -> ErasureResult | None:
        if not files:
            return ErasureResult(dataset, 0, 0, 0, 0, 0)
        table_df = read_files(spark, files)
        if PATIENT_ID not in table_df.columns:
            return None
        rows_before = table_df.count()
        files_changed = remove_rows(table_df, flag_for_deletion)
        counts_after = (
            read_files(spark, files).agg(count("*"), count_distinct(PATIENT_ID)).first()
        )
        return ErasureResult(
            dataset, rows_before, *counts_after, len(files), files_changed
        )

    table_actions = [
        partial(erase_table, *entry)
        for entry in _list_table_files(storage, lake).items()
    ]
    history_action = partial(
        _erase_history, requested, _get_history_file_sizes(storage, lake), lake
    )
    results = list(
        filter(None, run_concurrently(spark, [history_action, *table_actions]))
    )
    counts_ddl = ", ".join(f"{name} long" for name in ErasureResult._fields[1:])
    return spark.createDataFrame(results, f"dataset string, {counts_ddl}")


def _list_table_files(storage: Storage, lake: LakeConfig) -> dict[str, list[str]]:
    """List the layers' Parquet files by table name, logging and skipping streaming datasets."""
    files_by_table = defaultdict(list)
    streaming_tables = set()
    for layer, folder in {
        "raw": lake.raw,
        "curated": lake.curated,
        "service": lake.service,
    }.items():
        for file in storage.file_sizes(folder):
            table = "/".join(
                [layer, *(name for name in file.split("/")[:-1] if "=" not in name)]
            )
            if streaming_match := re.match(
                f"(.*)/{STREAM_METADATA_DIR}|(.*/progress/[^/]+/state)", table
            ):
                streaming_tables.add(streaming_match[1] or streaming_match[2])
            elif file.endswith(".parquet"):
                files_by_table[table].append(f"{folder}/{file}")
            elif file.endswith(SCHEMA_FILE):
                files_by_table.setdefault(table, [])
    for table in sorted(streaming_tables):
        log.warning("%s belongs to a streaming job and is not erased from", table)
    return {
        table: files
        for table, files in sorted(files_by_table.items())
        if table not in streaming_tables
    }


def _get_history_file_sizes(storage: Storage, lake: LakeConfig) -> dict[str, int]:
    """The sizes of the delivered files in history, by their paths from the folder that holds all days."""
    root, prefix = posixpath.split(storage.qualified(lake.history))
    sizes = {}
    for folder in storage.listing(root).folders:
        if re.fullmatch(re.escape(prefix) + "-[0-9]{8}", folder):
            files = storage.file_sizes(f"{root}/{folder}")
            archive_files = {
                file
                for file in files
                if file.startswith((f"{UPLOADS}/", f"{ZIP_FILES}/", "_changes/"))
            }
            if archive_files:
                log.warning(
                    "The zip archives in %s/%s are not erased from", root, folder
                )
            sizes |= {
                f"{folder}/{file}": size
                for file, size in files.items()
                if file not in archive_files
            }
    return sizes


def _erase_history(
    requested: EntityLookup, sizes: dict[str, int], lake: LakeConfig
) -> ErasureResult:
    """Delete history lines with a requested ID in any field, since headers may be missing or wrong."""
    spark = requested.rows.sparkSession
    storage = Storage(spark)
    root = posixpath.dirname(storage.qualified(lake.history))
    relative_path = substring("path", len(root) + 2, length("path"))

    def qualify_paths(file_sizes: dict[str, int]) -> dict[str, int]:
        return {f"{root}/{file}": size for file, size in file_sizes.items()}

    def find_matches(df: DataFrame, *columns: str) -> DataFrame:
        tokens = df.select(
            *columns,
            explode(_split_on_separator(col("line").cast("string"))).alias("piece"),
        )
        matches = requested.join(
            tokens.withColumn("_id", normalize_for_matching(unquote(col("piece"))))
        )
        return matches.select(*columns).distinct()

    lines = read_raw_lines(spark, qualify_paths(sizes))
    lines_before = lines.count()
    affected_files = {
        file: sizes[file]
        for (file,) in find_matches(lines, "path").select(relative_path).collect()
    }

    staging_path = scratch_folder(spark)
    materialized_lines = materialize(
        read_raw_lines(spark, qualify_paths(affected_files))
    )
    numbered_lines = assign_line_numbers(
        materialized_lines, qualify_paths(affected_files)
    )
    retained_lines = numbered_lines.join(
        materialize(find_matches(numbered_lines, *_LINE_KEY)), _LINE_KEY, "left_anti"
    )
    retained_lines = retained_lines.withColumns(
        {"path": relative_path, "line_text": col("line").cast("string")}
    )
    restore_files(retained_lines, col("path"), staging_path)
    release_materialized(materialized_lines)

    def replace_file(file: str) -> None:
        if not storage.exists(f"{staging_path}/{file}"):
            storage.touch(f"{staging_path}/{file}")
        storage.replace(f"{staging_path}/{file}", f"{root}/{file}")

    map_concurrently(replace_file, affected_files)
    lines_after = (
        read_raw_lines(
            spark, qualify_paths(_get_history_file_sizes(storage, lake))
        ).count()
        if affected_files
        else lines_before
    )
    return ErasureResult(
        HISTORY, lines_before, lines_after, None, len(sizes), len(affected_files)
    )


def _split_on_separator(line: Column) -> Column:
    without_bom = ltrim(make_valid_utf8(line), lit("\ufeff"))
    return split(strip_carriage_return(without_bom), re.escape(dialect.SEPARATOR))

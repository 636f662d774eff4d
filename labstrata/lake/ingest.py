"""Ingestion job: load source files into raw tables with a load date, then move them to history.

Each load is a full snapshot. It overwrites every raw table for which it has files, even if they
contain no records, and leaves the other tables unchanged.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from labstrata import dialect
from labstrata.concurrency import run_concurrently
from labstrata.hospital import TABLES
from labstrata.lake.config import LakeConfig
from labstrata.operators.shapes import union_by_name
from labstrata.sources.archives import keep_archives, parse_blocks, unpack_archives
from labstrata.sources.scratch import release_materialized, materialize
from labstrata.sources.stage import CsvFiles, StageFile, claim_files, move_to_history
from labstrata.sources.storage import Storage
from labstrata.sources.tables import list_tables, read_table, write_table
from labstrata.specs import LOAD_DATE, TableSpec

log = logging.getLogger(__name__)

LOAD_METADATA_FILE = "_load.json"

# Decompressed text is stored in row groups of about 1 MB, so many tasks can parse one archive member.
BLOCKS_PER_ROW_GROUP = 64


class NoInputError(FileNotFoundError):
    """Raised when there are no CSV files to load."""


@dataclass(frozen=True)
class IngestReport:
    """Counts of files loaded per table, and of skipped files and archives."""

    file_counts: Mapping[str, int]
    unroutable_files: int
    broken_archives: int = 0


@dataclass
class _ArchiveMembers:
    """CSV members of complete archives: their text blocks, plus file counts and columns per table."""

    blocks: DataFrame | None = None
    counts: Counter[str | None] = field(default_factory=Counter)
    columns: Mapping[str, set[str]] = field(default_factory=lambda: defaultdict(set))
    broken_archives: int = 0


def ingest_stage(
    spark: SparkSession,
    lake: LakeConfig,
    load_date: date,
    specs: Mapping[str, TableSpec] = TABLES,
    archives: DataFrame | None = None,
) -> IngestReport:
    """Load staged CSV files and any archives, then move all staged files to history on success."""
    files = claim_files(spark, lake.stage)
    report = load_files(spark, files, lake, load_date, specs, archives)
    move_to_history(spark, files, lake.history_folder(load_date))
    return report


def ingest_archives(
    archives: DataFrame,
    lake: LakeConfig,
    load_date: date,
    specs: Mapping[str, TableSpec] = TABLES,
) -> IngestReport:
    """Load only the given archives, ignoring the stage folder."""
    return load_files(archives.sparkSession, [], lake, load_date, specs, archives)


def load_files(
    spark: SparkSession,
    files: Sequence[StageFile],
    lake: LakeConfig,
    load_date: date,
    specs: Mapping[str, TableSpec] = TABLES,
    archives: DataFrame | None = None,
) -> IngestReport:
    """Overwrite the raw tables targeted by the given CSV files and by those in complete archives.

    An archive member takes precedence over a staged file with the same name. Archives are retained
    in history; corrupt archives and unroutable members are recorded under `problems` in the
    control folder.
    """
    members = (
        _ArchiveMembers()
        if archives is None
        else _extract_archives(archives, lake, load_date)
    )
    files = _exclude_replaced_files(
        [file for file in files if dialect.is_csv(file.name)], members
    )
    file_counts = members.counts + Counter(
        dialect.parse_table_name(file.name) for file in files
    )
    if not file_counts:
        raise NoInputError(
            f"There is no CSV file in {lake.stage} or in any complete archive"
        )
    unroutable_count = file_counts.pop(None, 0)
    files_by_table = route_files(files)

    def load_table(table: str) -> None:
        csv_files = (
            CsvFiles(spark, files_by_table[table]) if table in files_by_table else None
        )
        columns = _merge_column_names(
            specs.get(table),
            members.columns[table] | (csv_files.columns() if csv_files else set()),
        )
        source_dfs = [csv_files.records(columns)] if csv_files else []
        if members.counts[table]:
            source_dfs.append(
                parse_blocks(members.blocks.filter(col("table_name") == table), columns)
            )
        raw_df = union_by_name(source_dfs).withColumn(LOAD_DATE, lit(load_date))
        metadata = {
            "table": table,
            "loaded_on": load_date.isoformat(),
            "file_count": file_counts[table],
        }
        write_table(raw_df, lake.raw_table(table), notes={LOAD_METADATA_FILE: metadata})
        log.info("Loaded %d files into %s", file_counts[table], lake.raw_table(table))

    history_actions = (
        []
        if archives is None
        else [partial(keep_archives, archives, lake.history_folder(load_date))]
    )
    run_concurrently(
        spark,
        [*history_actions, *(partial(load_table, table) for table in file_counts)],
    )
    if members.blocks is not None:
        release_materialized(members.blocks)
    return IngestReport(dict(file_counts), unroutable_count, members.broken_archives)


def route_files(files: Iterable[StageFile]) -> dict[str, list[StageFile]]:
    """Group files by target table. CSV files whose name maps to no table are logged and skipped."""
    files_by_table = defaultdict(list)
    for file in files:
        if table := dialect.parse_table_name(file.name):
            files_by_table[table].append(file)
        elif dialect.is_csv(file.name):
            log.warning("The name of %s gives no table, so it is not loaded", file.path)
    return dict(files_by_table)


def raw_rows(
    spark: SparkSession,
    files: Sequence[StageFile],
    spec: TableSpec | None,
    **stamps: Column,
) -> DataFrame:
    """Read one table's files into its raw schema, adding the `stamps` columns derived from `file`."""
    csv_files = CsvFiles(spark, files)
    return csv_files.records(
        _merge_column_names(spec, csv_files.columns() - set(stamps)), **stamps
    )


def raw_status(spark: SparkSession, lake: LakeConfig) -> DataFrame:
    """Return each raw table's row count and, for snapshots, its load date and source file count."""
    storage = Storage(spark)

    def build_status(df: DataFrame, metadata: Mapping[str, object]) -> DataFrame:
        return df.select(
            lit(metadata.get("table")).cast("string").alias("table_name"),
            lit(metadata.get("loaded_on")).cast("date").alias("loaded_on"),
            lit(metadata.get("file_count")).cast("bigint").alias("file_count"),
            count("*").alias("row_count"),
        )

    statuses = [build_status(spark.range(0), {}).filter(lit(False))]
    for folder in list_tables(spark, lake.raw):
        path = f"{lake.raw}/{folder}"
        metadata = storage.read_note(f"{path}/{LOAD_METADATA_FILE}") or {
            "table": unquote(folder)
        }
        statuses.append(build_status(read_table(spark, path), metadata))
    return union_by_name(statuses)


def _extract_archives(
    archives: DataFrame, lake: LakeConfig, load_date: date
) -> _ArchiveMembers:
    """Decompress the archives once, without a shuffle, into blocks of lines on shared storage."""
    blocks = materialize(unpack_archives(archives), row_group_rows=BLOCKS_PER_ROW_GROUP)
    errors = blocks.dropna(subset="problem")
    members, has_partial_extraction = _summarize_blocks(blocks)
    if has_partial_extraction:
        valid_blocks = blocks.join(
            materialize(errors.select("archive_id")), "archive_id", "left_anti"
        )
        members, _ = _summarize_blocks(valid_blocks.unionByName(errors))
    if members.broken_archives or members.counts[None]:
        path = f"{lake.control}/problems/{load_date:%Y%m%d}"
        skip_reason = coalesce("problem", lit("The name gives no table")).alias(
            "problem"
        )
        skipped = members.blocks.filter(col("table_name").isNull())
        write_table(
            skipped.select(
                "archive_id", "archive_name", "file_name", skip_reason
            ).distinct(),
            path,
        )
        message = "%d broken archives and %d CSV names without a table: see %s"
        log.warning(message, members.broken_archives, members.counts[None], path)
    return members


def _summarize_blocks(blocks: DataFrame) -> tuple[_ArchiveMembers, bool]:
    """Summarize blocks from one row per distinct header, and report if any archive failed after opening."""
    file_count = count_distinct(struct("archive_id", "file_name")).alias("files")
    header_groups = (
        blocks.groupBy("table_name", "columns", "was_opened").agg(file_count).collect()
    )
    members = _ArchiveMembers(blocks)
    for group in header_groups:
        if group.columns is None:
            members.broken_archives += group.files
        else:
            members.counts[group.table_name] += group.files
            members.columns[group.table_name].update(group.columns)
    return members, any(group.was_opened for group in header_groups)


def _exclude_replaced_files(
    files: list[StageFile], members: _ArchiveMembers
) -> list[StageFile]:
    if not files or not members.counts:
        return files
    staged_names_df = members.blocks.sparkSession.createDataFrame(
        [(file.name,) for file in files], ["file_name"]
    )
    duplicate_names_df = staged_names_df.join(
        members.blocks.select("file_name").distinct(), "file_name", "left_semi"
    )
    replaced_names = {row.file_name for row in duplicate_names_df.collect()}
    return [file for file in files if file.name not in replaced_names]


def _merge_column_names(
    spec: TableSpec | None, source_columns: Iterable[str]
) -> list[str]:
    """Return the declared columns followed by any extra source columns in sorted order."""
    declared_columns = spec.columns if spec else ()
    return [
        *declared_columns,
        *sorted(set(source_columns) - {*declared_columns, LOAD_DATE}),
    ]

"""Read and write Parquet tables, one per folder. Partially written tables are never treated as complete."""

import posixpath
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labstrata.concurrency import run_concurrently
from labstrata.operators.packing import Packing
from labstrata.sources.changes import (
    SUCCESS_MARKER,
    apply_once,
    complete_pending_commits,
    get_snapshot_during_commit,
)
from labstrata.sources.storage import Storage, is_hidden

SCHEMA_FILE = "_schema.json"

# Lab rows compress to a few bytes, so a default-sized Parquet row group would hold over ten
# million rows, all read by a single task. This session setting caps the rows per row group.
ROW_GROUP_SETTING = "spark.labstrata.rowGroupRows"

# Spark's streaming file sink logs committed files here, and readers see only those files.
STREAM_METADATA_DIR = "_spark_metadata"


class IncompleteTableError(OSError):
    """Raised when a table folder exists but the job that wrote it didn't finish."""


def parquet_options(
    rows: DataFrame, row_group_rows: int | None = None
) -> dict[str, object]:
    """Return the Parquet writer options for `rows`. The caller is responsible for the success marker."""
    options: dict[str, object] = {
        "compression": "snappy",
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    if row_limit := row_group_rows or rows.sparkSession.conf.get(
        ROW_GROUP_SETTING, None
    ):
        options["parquet.block.row.count.limit"] = row_limit
    if "binary" in dict(rows.dtypes).values():
        # A binary value may hold an entire archive, so don't wait the default 100 rows to check the page size.
        options["parquet.page.size.row.check.min"] = 1
    return options


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    notes: Mapping[str, object] | None = None,
) -> None:
    """Overwrite a table with Snappy Parquet files, written in parallel, and save `notes` as JSON sidecar files.

    Partitioned data is rebalanced first, so a small partition becomes one file instead of one per
    task, and a skewed partition is split across many tasks.
    """
    write_without_shuffle(
        rebalance_partitions(rows, partition_by), path, partition_by, notes
    )


def rebalance_partitions(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns into evenly sized tasks. No-op without partition columns."""
    if not partition_by:
        return rows
    packing = Packing.of(rows, apart=partition_by)
    return packing.unpack(packing.pack(rows).hint("rebalance", *partition_by))


def write_tables(tables: Mapping[str, DataFrame]) -> None:
    """Concurrently overwrite several unpartitioned tables, keyed by path."""
    if tables:
        spark = next(iter(tables.values())).sparkSession
        run_concurrently(
            spark, [partial(write_table, df, path) for path, df in tables.items()]
        )


def append_table(
    rows: DataFrame, path: str, batch_id: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a table idempotently, skipping the write if `batch_id` was already applied."""
    folder, table_name = posixpath.split(path)

    def write_to_staging(staging_folder: str) -> None:
        write_table(rows, f"{staging_folder}/{table_name}", partition_by)

    apply_once(rows.sparkSession, folder, f"{table_name}-{batch_id}", write_to_staging)


def write_without_shuffle(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    notes: Mapping[str, object] | None = None,
    **options: object,
) -> None:
    """Overwrite a table without shuffling. Extra options are passed to the DataFrameWriter."""
    storage = Storage(rows.sparkSession)
    # Complete pending commits first so they can't add their files to the new table later.
    complete_pending_commits(storage, posixpath.dirname(path))
    rows.write.partitionBy(*partition_by).options(
        **parquet_options(rows), **options
    ).parquet(path, "overwrite")
    for file_name, content in {
        SCHEMA_FILE: rows.schema.jsonValue(),
        **(notes or {}),
    }.items():
        storage.write_note(f"{path}/{file_name}", content)
    storage.touch(f"{path}/{SUCCESS_MARKER}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a complete table can be read at the path."""
    storage = Storage(spark)
    return (
        _is_committed(storage, path)
        or get_snapshot_during_commit(storage, path) is not None
    )


def read_table(
    spark: SparkSession, path: str, files: Iterable[str] | None = None
) -> DataFrame:
    """Read a complete table, or a subset of its files, preserving the original column order and types.

    Partition inference would turn the state code `07` into the integer 7 and move partition columns
    last, so the saved schema is used when available. If a commit was interrupted, this returns a
    consistent snapshot from either before or after that commit. Nothing is written.
    """
    storage = Storage(spark)
    if _is_committed(storage, path):
        schema = read_saved_schema(storage, path)
    elif snapshot := get_snapshot_during_commit(storage, path):
        files = set(storage.data_files(path) if files is None else files) - set(
            snapshot.skipped_files
        )
        schema = next(
            filter(
                None,
                (
                    read_saved_schema(storage, folder)
                    for folder in snapshot.note_folders
                ),
            ),
            None,
        )
    elif storage.exists(path):
        raise IncompleteTableError(f"The table at {path} was not written completely")
    else:
        raise FileNotFoundError(f"There is no table at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    if files is None:
        df = reader.parquet(path)
    else:
        df = reader.option("basePath", path).parquet(
            *(f"{path}/{file}" for file in sorted(files))
        )
    return df if schema is None else df.to(schema)


def collect_relative_file_paths(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> list[str]:
    """Collect the distinct URIs in the `file` column as paths relative to the table root."""
    uris = rows.select("file").distinct().collect()
    return [
        "/".join(unquote(uri).split("/")[-len(partition_by) - 1 :]) for (uri,) in uris
    ]


def _is_committed(storage: Storage, path: str) -> bool:
    return storage.exists(f"{path}/{SUCCESS_MARKER}") or storage.exists(
        f"{path}/{STREAM_METADATA_DIR}"
    )


def read_saved_schema(storage: Storage, path: str) -> StructType | None:
    """Return the schema saved by the table's last write, or None if another tool wrote the table."""
    schema_json = storage.read_note(f"{path}/{SCHEMA_FILE}")
    return (
        None if schema_json is None else StructType.fromJson(schema_json).toNullable()
    )


def list_tables(spark: SparkSession, layer_path: str) -> list[str]:
    """List the names of the table folders in a layer."""
    return [
        name
        for name in Storage(spark).listing(layer_path).folders
        if not is_hidden(name)
    ]

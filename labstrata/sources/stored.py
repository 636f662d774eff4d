"""Tables that are updated incrementally, one batch at a time."""

import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labstrata.functions.hashing import fingerprint
from labstrata.operators.screening import KeyFilter
from labstrata.operators.winners import drop_existing_keys
from labstrata.sources.changes import apply_once
from labstrata.sources.storage import Storage
from labstrata.sources.tables import (
    collect_relative_file_paths,
    table_exists,
    read_table,
    write_table,
)

SHARD_COLUMN = "shard"

# Takes the existing rows that a batch could affect and the batch itself, and returns the merged rows.
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

# Deduplicates a DataFrame to one row per key.
SelectFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with atomic updates.

    An update with a `batch_id` is applied at most once, so replaying a batch is idempotent.

    Attributes:
        path: the table's folder.
        shard: builds a non-null date or integer expression with bounded cardinality that depends
            only on a row's key. The table is partitioned by it, and an update reads and
            rewrites only the shards that its batch touches.
    """

    path: str
    shard: Callable[[], Column] | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current rows, without the shard column."""
        return read_table(spark, self.path).drop(SHARD_COLUMN)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: MergeFn,
        batch_id: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        """Replace the existing rows that the batch could affect with `merge_fn(existing_df, batch_df)`.

        If `key` is given, it must be unique in the table, and only the files that contain one of the
        batch's keys are read in full and rewritten.
        """

        def write_merged(staging_path: str) -> list[str]:
            affected_files = (
                self._files_with_keys_of(batch_df, key)
                if key
                else self._files_in_shards_of(batch_df)
            )
            self._write(
                merge_fn(self._rows_in(affected_files, batch_df), batch_df),
                staging_path,
            )
            return affected_files

        self._apply(batch_df.sparkSession, batch_id, write_merged)

    def upsert(
        self, batch_df: DataFrame, key: Sequence[str], batch_id: str | None = None
    ) -> None:
        """Insert the batch's rows, replacing existing rows with the same key. Batch keys must be unique."""
        self.merge(
            batch_df,
            lambda existing_df, new_df: drop_existing_keys(
                existing_df, new_df, key
            ).unionByName(new_df),
            batch_id,
            key,
        )

    def append_new(
        self,
        batch_df: DataFrame,
        key: Sequence[str],
        batch_id: str | None = None,
        dedupe_fn: SelectFn | None = None,
    ) -> None:
        """Append the batch's rows whose keys aren't in the table yet, without rewriting existing files.

        Batch keys must be unique unless `dedupe_fn` is given. In that case, hashes identify the keys that
        occur only once across the batch and the table, and most of those rows bypass deduplication.
        """

        def get_new_rows(existing_df: DataFrame) -> DataFrame:
            if dedupe_fn is None:
                return drop_existing_keys(batch_df, existing_df, key)
            duplicate_filter = KeyFilter.of_repeats(
                batch_df.select(*key).union(existing_df.select(*key)), key
            )
            possible_duplicates_df, unique_df = duplicate_filter.split(batch_df)
            return unique_df.unionByName(
                drop_existing_keys(
                    dedupe_fn(possible_duplicates_df),
                    duplicate_filter.passing(existing_df),
                    key,
                )
            )

        def write_new_rows(staging_path: str) -> list[str]:
            self._write(
                get_new_rows(
                    self._rows_in(self._files_in_shards_of(batch_df), batch_df)
                ),
                staging_path,
            )
            return []

        self._apply(batch_df.sparkSession, batch_id, write_new_rows)

    @property
    def _partition_by(self) -> list[str]:
        return [SHARD_COLUMN] if self.shard else []

    def _apply(
        self,
        spark: SparkSession,
        batch_id: str | None,
        write_fn: Callable[[str], list[str]],
    ) -> None:
        folder, table_name = posixpath.split(self.path)

        def write_to_staging(staging_folder: str) -> list[str]:
            return [
                f"{table_name}/{file}"
                for file in write_fn(f"{staging_folder}/{table_name}")
            ]

        apply_once(
            spark,
            folder,
            f"{table_name}-{batch_id or uuid.uuid4().hex}",
            write_to_staging,
        )

    def _write(self, df: DataFrame, path: str) -> None:
        write_table(
            df.withColumn(SHARD_COLUMN, self.shard()) if self.shard else df,
            path,
            self._partition_by,
        )

    def _files_with_keys_of(self, batch_df: DataFrame, key: Sequence[str]) -> list[str]:
        """Find the files containing the batch's keys, reading only key columns and shuffling only their hashes."""
        if not table_exists(batch_df.sparkSession, self.path):
            return []
        hash_columns = fingerprint(*key)
        existing_df = read_table(batch_df.sparkSession, self.path).withColumns(
            hash_columns | {"file": col("_metadata.file_path")}
        )
        batch_hashes_df = (
            batch_df.withColumns(hash_columns)
            .select(*hash_columns)
            .distinct()
            .hint("merge")
        )
        return collect_relative_file_paths(
            existing_df.join(batch_hashes_df, list(hash_columns), "left_semi"),
            self._partition_by,
        )

    def _files_in_shards_of(self, batch_df: DataFrame) -> list[str]:
        spark = batch_df.sparkSession
        files = (
            Storage(spark).data_files(self.path)
            if table_exists(spark, self.path)
            else []
        )
        if not files or self.shard is None:
            return files
        shard_folders = {
            f"{SHARD_COLUMN}={shard}"
            for (shard,) in batch_df.select(self.shard()).distinct().collect()
        }
        return [file for file in files if posixpath.dirname(file) in shard_folders]

    def _rows_in(self, files: list[str], batch_df: DataFrame) -> DataFrame:
        """Read the given table files, or return an empty DataFrame with the batch's schema if there are none."""
        return (
            read_table(batch_df.sparkSession, self.path, files).drop(SHARD_COLUMN)
            if files
            else batch_df.filter(lit(False))
        )

"""Small-file compaction for partitioned tables."""

import posixpath
import uuid
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, pmod, xxhash64

from labstrata.operators.joins import join_group_aggregates
from labstrata.sources.changes import apply_once, complete_pending_commits
from labstrata.sources.scratch import materialize
from labstrata.sources.storage import Storage
from labstrata.sources.tables import (
    collect_relative_file_paths,
    read_table,
    write_without_shuffle,
)

MAX_FILE_ROWS = 1_000_000

# Target file size as a fraction of the row limit, leaving room for variance in both directions.
TARGET_FILL_RATIO = 0.75

# Number of runs of consecutive rows in a full file. Keeping adjacent rows together aids compression.
RUNS_PER_FILE = 2_000


def compact(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    max_file_rows: int = MAX_FILE_ROWS,
) -> DataFrame:
    """Compact a table to at most `max_file_rows` per file, using no more files than if all were half full.

    Files between half full and full are skipped, as are partitions that wouldn't benefit, so the
    cost scales with the data appended since the last compaction. Rows are bucketed by their source
    position, which distributes even duplicate rows evenly and is deterministic across task retries.

    Returns the file count of each partition before compaction, as `files_before`.
    """
    folder, table = posixpath.split(path)
    complete_pending_commits(Storage(spark), folder)
    table_df = read_table(spark, path)
    run_index = floor(col("_metadata.row_index") / ceil(max_file_rows / RUNS_PER_FILE))
    indexed_df = table_df.select(
        "*", col("_metadata.file_path").alias("_file"), run_index.alias("_run")
    )
    file_stats = materialize(
        indexed_df.groupBy(*partition_by, "_file").agg(count("*").alias("_rows"))
    )

    def write_compacted_files(staging_path: str) -> list[str]:
        plan = materialize(
            _select_files_to_rewrite(file_stats, partition_by, max_file_rows)
        )
        replaced_files = collect_relative_file_paths(
            plan.select(col("_file").alias("file")), partition_by
        )
        if replaced_files:
            bucket = pmod(xxhash64("_file", "_run"), "_slots")
            compacted_df = (
                join_group_aggregates(indexed_df, plan, ["_file"])
                .repartition(*partition_by, bucket)
                .to(table_df.schema)
            )
            write_without_shuffle(
                compacted_df,
                f"{staging_path}/{table}",
                partition_by,
                maxRecordsPerFile=max_file_rows,
            )
        return [f"{table}/{file}" for file in replaced_files]

    apply_once(spark, folder, f"compact-{uuid.uuid4().hex}", write_compacted_files)
    return file_stats.groupBy(*partition_by).agg(count("*").alias("files_before"))


def count_files_per_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Count the data `files` per partition. `df` must be read directly from the table."""
    return df.groupBy(*partition_by).agg(
        count_distinct("_metadata.file_name").alias("files")
    )


def _select_files_to_rewrite(
    file_stats: DataFrame, partition_by: Sequence[str], max_file_rows: int
) -> DataFrame:
    """Return undersized and oversized files worth rewriting, with their partition's output file count."""
    row_count = col("_rows")
    partition_window = Window.partitionBy(*partition_by)
    target_file_count = F.ceil(
        F.sum(row_count).over(partition_window) / (TARGET_FILL_RATIO * max_file_rows)
    )
    should_rewrite = (count("*").over(partition_window) > target_file_count) | (
        F.max(row_count).over(partition_window) > max_file_rows
    )
    return (
        file_stats.filter(~row_count.between(max_file_rows / 2, max_file_rows))
        .select(
            "_file", target_file_count.alias("_slots"), should_rewrite.alias("_gains")
        )
        .filter("_gains")
        .drop("_gains")
    )

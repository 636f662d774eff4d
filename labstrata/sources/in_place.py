"""Hard deletes that rewrite Parquet files in place, leaving no copy of the deleted rows."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    lit,
    shiftright,
    xxhash64,
)

from labstrata.functions.hashing import single_bit_mask
from labstrata.sources.scratch import release_materialized, materialize, scratch_folder
from labstrata.sources.settings import ONE_FILE_PER_PARTITION, clone_session
from labstrata.sources.storage import Storage, map_concurrently
from labstrata.sources.tables import parquet_options

DELETE_FLAG_COLUMN = "_unwanted"

# Approximate number of delete masks per rewrite job. Each is a bitmask covering 64 consecutive rows.
MASKS_PER_JOB = 500_000

# Adds the boolean DELETE_FLAG_COLUMN to a DataFrame. May omit rows that are not flagged for deletion.
DeleteMarker = Callable[[DataFrame], DataFrame]


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files with schema merging and without partition discovery."""
    return spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(
        *paths
    )


def remove_rows(df: DataFrame, mark: DeleteMarker) -> int:
    """Delete flagged rows from the files loaded by `read_files` and return the number of files rewritten.

    Each file is replaced atomically under the same name, even if no rows remain. Retained rows are
    therefore always visible exactly once, an interrupted run can simply be retried, and a stream
    watching the folder doesn't treat rewritten files as new. The shared scratch folder must be on
    the same filesystem as the files.

    The positions of deleted rows are broadcast, so retained rows are neither shuffled nor sorted.
    """
    uri = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    delete_masks = materialize(
        mark(df.withColumns({"_uri": uri, "_row": row_index}))
        .filter(DELETE_FLAG_COLUMN)
        .groupBy("_uri", shiftright("_row", 6).alias("_word"))
        .agg(bit_or(single_bit_mask(col("_row"))).alias("_mask"))
        .withColumn("_file", xxhash64("_uri"))
    )
    affected_files = delete_masks.groupBy("_file", "_uri").count().collect()
    paths_by_job, total_masks = defaultdict(dict), 0
    for uri_hash, file_uri, mask_count in affected_files:
        paths_by_job[total_masks // MASKS_PER_JOB][uri_hash] = unquote(file_uri)
        total_masks += mask_count
    for paths in paths_by_job.values():
        _rewrite_files(
            df, paths, delete_masks.filter(col("_file").isin(list(paths))).drop("_uri")
        )
    release_materialized(delete_masks)
    return len(affected_files)


def _rewrite_files(
    df: DataFrame, paths: Mapping[int, str], delete_masks: DataFrame
) -> None:
    """Rewrite the files in `paths`, keyed by URI hash, without the rows flagged in `delete_masks`."""
    spark = df.sparkSession
    row_index = col("_metadata.row_index")
    storage = Storage(spark)
    staging_folder = f"{scratch_folder(spark)}/files"
    reader = (
        clone_session(spark, ONE_FILE_PER_PARTITION)
        .read.schema(df.schema)
        .option("recursiveFileLookup", True)
    )
    retained_rows = (
        reader.parquet(*paths.values())
        .withColumns(
            {
                "_file": xxhash64("_metadata.file_path"),
                "_word": shiftright(row_index, 6),
                "_bit": single_bit_mask(row_index),
            }
        )
        .join(broadcast(delete_masks), ["_file", "_word"], "left")
        .filter(coalesce("_mask", lit(0)).bitwiseAND(col("_bit")) == 0)
        .drop("_word", "_bit", "_mask")
    )
    options = parquet_options(retained_rows) | {"maxRecordsPerFile": 0}
    retained_rows.write.partitionBy("_file").options(**options).parquet(staging_folder)

    def replace_file(uri_hash: int) -> None:
        partition_folder = f"{staging_folder}/_file={uri_hash}"
        if not storage.exists(partition_folder):
            df.limit(0).write.parquet(partition_folder)
        [file] = storage.data_files(partition_folder)
        storage.replace(f"{partition_folder}/{file}", paths[uri_hash])

    map_concurrently(replace_file, paths)

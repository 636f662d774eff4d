"""Scratch folders on shared storage that all executors can access and that survives executor loss."""

import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from labstrata.sources.storage import Storage
from labstrata.sources.tables import parquet_options

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by `materialize` to its scratch folder.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="labstrata-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder without creating it."""
    return f"{get_checkpoint_folder(spark)}/labstrata/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate data that is deleted when the application exits."""
    folder = new_scratch_folder(spark, "scratch")
    Storage(spark).make_temporary_folder(folder)
    return folder


def materialize(df: DataFrame, row_group_rows: int | None = None) -> DataFrame:
    """Write the DataFrame to scratch Parquet files and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the optimizer
    the actual data size, so broadcast decisions don't rely on estimates.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.options(**parquet_options(df, row_group_rows)).parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the files of a `materialize` result that will not be read again. No-op for other DataFrames."""
    if folder := _materialized_paths.pop(df, None):
        Storage(df.sparkSession).remove_temporary_folder(folder)

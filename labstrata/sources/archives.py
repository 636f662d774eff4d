"""Extraction of zipped exports on the executors.

Each archive is a row with `archive_id`, `archive_name`, and either `zip_bytes` or `path` and `length`.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    format_string,
    lit,
    sequence,
    sha2,
    split,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from labstrata import dialect
from labstrata.functions import lines
from labstrata.sources import unzip
from labstrata.sources.files import write_whole_files
from labstrata.sources.records import parse_lines, get_column_positions
from labstrata.sources.storage import Storage
from labstrata.sources.stored import StoredTable

# Pickle these two small modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(dialect)
cloudpickle.register_pickle_by_value(unzip)

# Archive bytes per task, used to distribute a zip file's members across tasks.
BYTES_PER_SPLIT = 32 << 20

# Subfolders of a daily history folder, for uploaded bytes and zip file copies respectively.
UPLOADS, ZIP_FILES = "archives", "zip_files"

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "modified": pa.int64()}
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the zip files matching a file path, folder or glob, without reading their contents."""
    files = Storage(spark).matching_files(path)
    listing = pa.Table.from_pylist([file._asdict() for file in files], _LISTING_SCHEMA)
    return spark.createDataFrame(listing).select(
        xxhash64("path", "modified", "length").alias("archive_id"),
        substring_index("path", "/", -1).alias("archive_name"),
        "path",
        "length",
    )


def summarize_archives(archives: DataFrame) -> DataFrame:
    """Return each upload's SHA-256 `digest` and its member counts, or a `problem` if it is unreadable."""
    content = col("zip_bytes")
    sources = archives.select(
        "archive_id", sha2(content, 256).alias("digest"), content.alias("source")
    )
    return sources.mapInArrow(unzip.summarize, from_arrow_schema(unzip.SUMMARY_SCHEMA))


def unpack_archives(
    archives: DataFrame, bytes_per_share: int = BYTES_PER_SPLIT
) -> DataFrame:
    """Extract CSV members as blocks of lines, each with its file's `columns` and `table_name`.

    Zip files are streamed from their path, so neither they nor their members have a size limit.
    Every block includes its header, so a very large member can be parsed in parallel.

    A corrupt archive yields a row with its `problem`; if `was_opened` is true, it may also yield blocks.
    """
    id_columns = ["archive_id", "archive_name"]
    if "path" in archives.columns:
        num_splits = (floor(col("length") / bytes_per_share) + 1).alias("shares")
        sources = archives.select(*id_columns, col("path").alias("source"), num_splits)
        sources = sources.withColumn(
            "share", explode(sequence(lit(0), col("shares") - 1))
        )
        sources = sources.repartition(
            int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    else:
        sources = archives.select(*id_columns, col("zip_bytes").alias("source"))
        sources = sources.withColumns({"share": lit(0), "shares": lit(1)})
    blocks = sources.mapInArrow(unzip.unpack, from_arrow_schema(unzip.BLOCK_SCHEMA))
    return blocks.withColumn("table_name", lines.table_of(col("file_name")))


def parse_blocks(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each non-blank line into the given string columns. Columns missing from a file are null."""
    with_positions = blocks.select(
        get_column_positions("columns", columns).alias("positions"), "text"
    )
    return parse_lines(
        with_positions.select("positions", explode(split("text", "\n")).alias("line")),
        columns,
    )


def keep_archives(archives: DataFrame, history: str) -> None:
    """Idempotently store exact copies of the archives in a daily history folder.

    Zip files are copied. Uploads are appended to a table because there may be millions of them.
    """
    if "path" in archives.columns:
        folder = Storage(archives.sparkSession).qualified(f"{history}/{ZIP_FILES}")
        target_path = format_string(
            "%s/%016x-%s", lit(folder), "archive_id", "archive_name"
        )
        write_whole_files(archives.select(target_path.alias("copy"), "path"))
    else:
        StoredTable(f"{history}/{UPLOADS}").append_new(archives, ["archive_id"])

"""Distributed file I/O that preserves file names and exact bytes."""

import codecs
import re
from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from labstrata.operators.joins import join_group_aggregates
from labstrata.operators.shapes import union_by_name
from labstrata.sources import by_path
from labstrata.sources.scratch import materialize
from labstrata.sources.settings import clone_session

# Pickle this small module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(by_path)

# Paths that Spark would skip, misinterpret as globs or URI schemes, or automatically decompress.
_UNSUPPORTED_PATH_PATTERN = re.compile(
    r"/[_.][^/]*\Z|[*?\[\]{}\\]|:[^/]*\Z|\.(_COPYING_|bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\Z",
    re.IGNORECASE,
)


def read_raw_lines(spark: SparkSession, file_sizes: Mapping[str, int]) -> DataFrame:
    """Read lines as bytes without the line feed, given a mapping of qualified paths to file sizes.

    Within each split, identified by `path` and `start`, lines have consecutive `place` values. These
    are not stable across reads, and a file's first `line` may lack its byte-order mark (BOM). Any file
    that Spark's text source would misread is streamed by a single task.
    """
    native_paths = [
        path
        for path, size in file_sizes.items()
        if _is_text_source_readable(path, size)
    ]
    fallback_paths = _parallelize_paths(
        spark, sorted(file_sizes.keys() - set(native_paths))
    )
    streamed_lines = fallback_paths.mapInArrow(
        by_path.read_lines, from_arrow_schema(by_path.LINE_SCHEMA)
    )
    if not native_paths:
        return streamed_lines
    lines = spark.read.text(
        native_paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B"))).alias(
            "path"
        ),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("place"),
        col("value").cast("binary").alias("line"),
    )
    return (
        lines
        if len(native_paths) == len(file_sizes)
        else lines.unionByName(streamed_lines)
    )


def assign_line_numbers(lines: DataFrame, file_sizes: Mapping[str, int]) -> DataFrame:
    """Return `path`, 1-based `line_no` and `line` (BOM restored) from materialized `read_raw_lines` output.

    Lines are numbered within each split, so the per-file running total only sums the splits' line counts.
    """
    native_paths = _parallelize_paths(
        lines.sparkSession,
        [
            path
            for path, size in file_sizes.items()
            if _is_text_source_readable(path, size)
        ],
    )
    boms = native_paths.mapInArrow(by_path.find_marks, "path string, mark binary")
    preceding_line_count = F.sum(count("*")).over(
        Window.partitionBy("path").orderBy("start")
    ) - count("*")
    split_offsets = lines.groupBy("path", "start").agg(
        (preceding_line_count - F.min("place") + 1).alias("shift")
    )
    line_no = col("place") + col("shift")
    return join_group_aggregates(
        lines, materialize(split_offsets.join(boms, "path", "left")), ["path", "start"]
    ).select(
        "path",
        line_no.alias("line_no"),
        coalesce(when(line_no == 1, concat("mark", "line")), "line").alias("line"),
    )


def read_numbered_lines(
    spark: SparkSession, file_sizes: Mapping[str, int]
) -> DataFrame:
    """Read UTF-8 files into rows of `path`, 1-based `line_no` and `line_text`."""
    lines = assign_line_numbers(
        materialize(read_raw_lines(spark, file_sizes)), file_sizes
    )
    return lines.select(
        "path",
        "line_no",
        make_valid_utf8(col("line").cast("string")).alias("line_text"),
    )


def write_whole_files(files: DataFrame) -> None:
    """Write files on the executors from rows of a qualified target path and either bytes or a source path."""
    _write_on_executors(files, by_path.write_files)


def write_byte_ranges(ranges: DataFrame) -> None:
    """Write mounted files on the executors from rows of `path`, `start` offset, file `size` and `content`."""
    _write_on_executors(
        ranges.select("path", "start", "size", "content"), by_path.write_ranges
    )


def _is_text_source_readable(path: str, size: int) -> bool:
    """Check whether Spark's text source can read all of a file's lines. It returns none for a BOM-only file."""
    return size != len(codecs.BOM_UTF8) and not _UNSUPPORTED_PATH_PATTERN.search(path)


def _parallelize_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    table = pa.table({"path": pa.array(paths, pa.string())})
    return spark.createDataFrame(table).repartition(
        spark.sparkContext.defaultParallelism
    )


def _write_on_executors(
    df: DataFrame,
    write_batches: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
) -> None:
    """Run `write_batches` on the executors. The writes are idempotent, so task retries are safe.

    A row can hold megabytes, so the union rebinds `df` to a session with an Arrow batch size of one.
    """
    session = clone_session(
        df.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    df = union_by_name([session.range(0).where(lit(False)).select(), df])
    df.mapInArrow(write_batches, "path string").write.format("noop").mode(
        "append"
    ).save()

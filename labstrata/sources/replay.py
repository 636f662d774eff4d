"""Replay recorded deliveries to backfill a new data lake or test a job against historical data."""

import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    lit,
    octet_length,
    raise_error,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from labstrata.concurrency import run_concurrently
from labstrata.operators.shapes import union_by_name
from labstrata.sources.files import write_byte_ranges
from labstrata.sources.scratch import scratch_folder
from labstrata.sources.storage import Storage, map_concurrently, is_hidden
from labstrata.sources.tables import write_without_shuffle
from labstrata.specs import LOAD_DATE

# Files are written in slices, each covering this many line numbers.
SLICE_LINES = 20_000


def restore_files(
    lines_df: DataFrame, path: Column, folder: str, slice_lines: int = SLICE_LINES
) -> None:
    """Write recorded lines (`line_no`, `line_text`) from the executors to files at `path` under `folder`.

    Large files are written in parallel: on a mounted disk, tasks write their slices at known offsets,
    and on HDFS the slices are concatenated natively. Object stores allow only one writer per file.
    """
    root = Storage(lines_df.sparkSession).qualified(folder)
    traversal_error = raise_error(concat(path, lit(f" would lie outside {folder}")))
    validated_path = when(
        array_contains(split(path, "/"), ".."), traversal_error
    ).otherwise(path)
    lines_df = lines_df.select(validated_path.alias("path"), "line_no", "line_text")
    if root.startswith("file:"):
        write_byte_ranges(
            build_file_slices(lines_df, slice_lines).withColumn(
                "path", concat(lit(f"{root}/"), "path")
            )
        )
    else:
        _write_and_concat_slices(lines_df, folder)


def build_file_slices(lines_df: DataFrame, slice_lines: int) -> DataFrame:
    """Return one row per slice of each `path`, with its `content`, `start` byte offset and total file `size`."""
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    by_slice = lines_df.withColumn(
        "slice", floor(col("line_no") / slice_lines)
    ).groupBy("path", "slice")
    file_window = Window.partitionBy("path")
    length = col("length")
    offsets_df = by_slice.agg(
        F.sum(octet_length("line_text") + 1).alias("length")
    ).withColumns(
        {
            "start": F.sum(length).over(file_window.orderBy("slice")) - length,
            "size": F.sum(length).over(file_window),
        }
    )
    contents_df = by_slice.agg(
        concat(array_join(sorted_lines, "\n"), lit("\n"))
        .cast("binary")
        .alias("content")
    )
    return contents_df.join(offsets_df.hint("shuffle_hash"), ["path", "slice"])


def _write_and_concat_slices(lines_df: DataFrame, folder: str) -> None:
    spark = lines_df.sparkSession
    storage = Storage(spark)
    slices_folder = f"{scratch_folder(spark)}/slices"
    lines_df = lines_df.withColumn("file", xxhash64("path"))
    if storage.can_concatenate(slices_folder):
        partitioned_df = lines_df.repartitionByRange("file", "line_no")
    else:
        partitioned_df = lines_df.repartition("file")
    writer = (
        partitioned_df.sortWithinPartitions("file", "line_no")
        .select("file", "line_text")
        .write
    )
    writer.partitionBy("file").text(slices_folder, compression="none")

    def concat_parts(row) -> None:
        parts_folder = f"{slices_folder}/file={row.file}"
        parts = [
            name for name in storage.listing(parts_folder).files if not is_hidden(name)
        ]
        parts.sort(
            key=lambda name: [int(number) for number in re.findall(r"[0-9]+", name)]
        )
        storage.concatenate(
            [f"{parts_folder}/{name}" for name in parts], f"{folder}/{row.path}"
        )

    map_concurrently(
        concat_parts, lines_df.select("file", "path").distinct().toLocalIterator()
    )


def daily_path() -> Column:
    """Return a recorded line's file path, relative to a stage folder with one subfolder per day."""
    return concat_ws("/", col("delivered_on").cast("string"), "file_name")


def deliver_files(lines_df: DataFrame, stage_folder: str) -> Iterator[tuple[date, str]]:
    """Replay recorded files into `STAGE/yyyy-MM-dd/` one day at a time, yielding each date and folder."""
    storage = Storage(lines_df.sparkSession)
    temp_folder = scratch_folder(lines_df.sparkSession)
    restore_files(lines_df, daily_path(), temp_folder)
    for day in storage.listing(temp_folder).folders:
        storage.move(f"{temp_folder}/{day}", f"{stage_folder}/{day}")
        yield date.fromisoformat(day), f"{stage_folder}/{day}"


def compute_load_cutoffs(tables: Sequence[DataFrame], batches: int) -> list[date]:
    """Split the load dates into `batches` consecutive batches and return the last date of each."""
    date_rows = (
        union_by_name(df.select(LOAD_DATE) for df in tables).distinct().collect()
    )
    load_dates = sorted(row[0] for row in date_rows) or [date.today()]
    return [
        load_dates[max(len(load_dates) * batch_num // batches, 1) - 1]
        for batch_num in range(1, batches + 1)
    ]


def split_loads(
    df: DataFrame, cutoffs: Sequence[date], load_date_column: str = LOAD_DATE
) -> list[DataFrame]:
    """Return one DataFrame per cutoff, containing the rows loaded in (previous cutoff, cutoff]."""
    load_date = col(load_date_column)
    lower_bounds = [lit(True), *(load_date > cutoff for cutoff in cutoffs)]
    return [
        df.filter(lower_bound & (load_date <= cutoff))
        for lower_bound, cutoff in zip(lower_bounds, cutoffs)
    ]


def deliver_loads(
    tables_by_inbox: Mapping[str, DataFrame], batches: int
) -> Iterator[date]:
    """Replay each table's loads into its inbox folder one batch at a time, oldest first.

    Yields each batch's cutoff date once all tables have been delivered through that date.
    """
    tables = list(tables_by_inbox.values())
    spark = tables[0].sparkSession
    storage = Storage(spark)
    temp_folder = scratch_folder(spark)
    cutoffs = compute_load_cutoffs(tables, batches)
    # Filter and write each batch separately, because a partitioned write would sort entire file splits.
    batch_dfs = [split_loads(df, cutoffs) for df in tables]

    def write_batch(table_idx: int, batch_idx: int) -> None:
        # Deliver an empty table as one empty file so that downstream jobs still create their outputs.
        if not batch_dfs[table_idx][batch_idx].isEmpty() or (
            batch_idx == 0 and tables[table_idx].isEmpty()
        ):
            write_without_shuffle(
                batch_dfs[table_idx][batch_idx],
                f"{temp_folder}/{table_idx}/batch={batch_idx}",
            )

    run_concurrently(
        spark,
        [
            partial(write_batch, i, j)
            for i in range(len(tables))
            for j in range(batches)
        ],
    )
    for batch_idx, cutoff in enumerate(cutoffs):
        for table_idx, inbox in enumerate(tables_by_inbox):
            folder = f"{temp_folder}/{table_idx}/batch={batch_idx}"
            moves = [
                (f"{folder}/{file}", f"{inbox}/{batch_idx}-{file}")
                for file in storage.data_files(folder)
            ]
            map_concurrently(lambda move: storage.move(*move), moves)
        yield cutoff

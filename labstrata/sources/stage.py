"""Discover delivered CSV files, parse each using its own header, and archive them."""

import json
import posixpath
import re
import time
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    length,
    lit,
    make_valid_utf8,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substring,
    substring_index,
    url_decode,
    when,
)

from labstrata import dialect
from labstrata.functions.lines import is_blank, strip_carriage_return
from labstrata.functions.text import extract_first_group
from labstrata.operators.joins import join_skewed
from labstrata.sources.files import read_numbered_lines
from labstrata.sources.records import parse_lines, get_column_positions
from labstrata.sources.scratch import materialize
from labstrata.sources.storage import Storage, map_concurrently

# Matches the name of a stage subfolder that holds one day's delivery.
DAY_FOLDER_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Claimed files are named `claimed~TIMESTAMP~NAME`, with special characters in NAME percent-encoded.
CLAIM_PREFIX = "claimed~"
_CLAIMED_NAME_PATTERN = re.compile(rf"{CLAIM_PREFIX}[0-9]+~(.+)", re.DOTALL)

# Spark skips names that start with _ or . and interprets these characters as glob or URI scheme syntax.
_SPECIAL_CHARACTERS = r"*?\[\]{}\\:"
_UNREADABLE_NAME_PATTERN = re.compile(rf"\A[_.]|[{_SPECIAL_CHARACTERS}]")


@dataclass(frozen=True, order=True)
class StageFile:
    """A top-level file in a stage folder."""

    path: str

    @property
    def name(self) -> str:
        """The original file name, as delivered."""
        basename = posixpath.basename(self.path)
        match = _CLAIMED_NAME_PATTERN.fullmatch(basename)
        return unquote(match[1]) if match else basename


def claim_files(
    spark: SparkSession, folder: str, free_names: bool = False
) -> list[StageFile]:
    """Return the folder's top-level files, renaming them where needed so Spark can read them.

    A file whose name Spark would silently skip or misinterpret is renamed in place to a unique path.
    With `free_names`, every file is renamed, so a later delivery with the same name isn't mistaken
    for the same file. The original name is still used for routing and is restored when the file
    moves to history.
    """
    storage = Storage(spark)
    timestamp_ns = time.time_ns()

    def claim_file(name: str) -> StageFile:
        if _CLAIMED_NAME_PATTERN.fullmatch(name) or not (
            free_names or _UNREADABLE_NAME_PATTERN.search(name)
        ):
            return StageFile(f"{folder}/{name}")
        escaped_name = re.sub(
            f"[%{_SPECIAL_CHARACTERS}]", lambda match: f"%{ord(match[0]):02X}", name
        )
        path = f"{folder}/{CLAIM_PREFIX}{timestamp_ns}~{escaped_name}"
        storage.move(f"{folder}/{name}", path)
        return StageFile(path)

    return map_concurrently(claim_file, storage.listing(folder).files)


class CsvFiles:
    """Reads CSV files with potentially different headers in a single splittable scan.

    Spark's CSV reader misaligns columns when headers differ, drops tab-only lines, and fails on very
    wide rows. The files are therefore read as text, and each line is joined to its file's header.
    """

    def __init__(self, spark: SparkSession, files: Sequence[StageFile]):
        uri = col("_metadata.file_path")
        line = strip_carriage_return(col("value"))
        line_order = struct("_metadata.file_block_start", monotonically_increasing_id())
        text_df = spark.read.text([file.path for file in files], lineSep="\n").filter(
            ~is_blank(line)
        )
        lines_df = text_df.select(
            uri.alias("file"),
            make_valid_utf8(line).alias("line"),
            line_order.alias("place"),
        )
        self._lines = lines_df.drop("place")
        self._headers = materialize(
            lines_df.groupBy("file").agg(min_by("line", "place").alias("header"))
        )
        distinct_headers = self._headers.select("header").distinct().collect()
        self._layouts = {
            header: dialect.consume_header([header]) for (header,) in distinct_headers
        }

    def columns(self) -> set[str]:
        """Return the union of column names across all headers."""
        return {name for names in self._layouts.values() for name in names}

    def records(self, columns: Sequence[str], **metadata_columns: Column) -> DataFrame:
        """Parse data lines into the given string columns and add metadata columns, which may reference `file`.

        If a header line is repeated within its file, the extra occurrences are treated as records.
        """
        layouts = json.dumps(
            [
                {"header": header, "names": names}
                for header, names in self._layouts.items()
            ]
        )
        names_by_header = map_from_entries(
            from_json(
                lit(layouts), "array<struct<header: string, names: array<string>>>"
            )
        )
        headers_df = self._headers.withColumns(
            {
                "positions": get_column_positions(
                    names_by_header[col("header")], columns
                ),
                **metadata_columns,
            }
        )
        lines_df = join_skewed(self._lines, headers_df, ["file"])
        is_header = col("line") == col("header")
        repeated_headers_df = (
            lines_df.filter(is_header)
            .select(*headers_df.columns)
            .exceptAll(headers_df)
            .withColumn("line", col("header"))
        )
        data_lines_df = lines_df.filter(~is_header).unionByName(repeated_headers_df)
        return parse_lines(data_lines_df, columns, *metadata_columns)


def original_file_name(file_uri: Column) -> Column:
    """Extract a claimed file's original name from the URI that Spark reports for it."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    return percent_decode(
        extract_first_group(
            percent_decode(substring_index(file_uri, "/", -1)),
            f"(?s){_CLAIMED_NAME_PATTERN.pattern}",
        )
    )


def read_deliveries(spark: SparkSession, stage_folder: str, today: date) -> DataFrame:
    """Read all lines of all files under a stage folder, in the schema that delivery audits expect.

    The columns are `file_name`, `delivered_on`, `line_no` (1-based) and `line_text`. The delivery date
    comes from the file's `yyyy-MM-dd` subfolder and defaults to `today`. Staged files are not modified.
    """
    storage = Storage(spark)
    root = storage.qualified(stage_folder)
    lines_df = read_numbered_lines(
        spark,
        {
            f"{root}/{name}": size
            for name, size in storage.file_sizes(stage_folder).items()
        },
    )
    rel_path = substring("path", len(root) + 2, length("path"))
    rel_path = regexp_replace(rel_path, f"(?<![^/]){CLAIM_PREFIX}[0-9]+~", "")
    folder_date = extract_first_group(
        rel_path, f"(?s)({DAY_FOLDER_PATTERN})/.+"
    ).try_cast("date")
    return lines_df.select(
        when(folder_date.isNull(), rel_path)
        .otherwise(extract_first_group(rel_path, "(?s)[^/]+/(.+)"))
        .alias("file_name"),
        coalesce(folder_date, lit(today)).alias("delivered_on"),
        "line_no",
        strip_carriage_return(col("line_text")).alias("line_text"),
    )


def move_to_history(
    spark: SparkSession, files: Iterable[StageFile], history_folder: str
) -> None:
    """Move files to a history folder, overwriting on name conflicts so the most recently claimed is kept."""
    storage = Storage(spark)
    files_by_name = defaultdict(list)
    for file in sorted(files):
        files_by_name[file.name].append(file)

    def move_files(name: str) -> None:
        for file in files_by_name[name]:
            storage.move(file.path, f"{history_folder}/{name}")

    map_concurrently(move_files, files_by_name)

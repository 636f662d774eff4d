"""Parsing of raw lines into records, shared by zipped and uncompressed sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, get

from labstrata.functions.lines import is_blank, split_fields, unquote
from labstrata.functions.text import empty_to_null


def get_column_positions(header_names: Column | str, columns: Sequence[str]) -> Column:
    """Return each column's zero-based index in the header, or -1 if it is missing."""
    return array(
        *((array_position(header_names, name) - 1).cast("int") for name in columns)
    )


def parse_lines(
    lines: DataFrame, columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Parse each non-blank `line` into a record, using `positions` to map fields to columns.

    Empty and missing fields become null, and any extra fields are dropped.
    """
    line = col("line")
    split_lines = lines.filter(~is_blank(line)).select(
        "positions", split_fields(line).alias("fields"), *passthrough_columns
    )
    values = (
        unquote(get("fields", col("positions")[index])) for index in range(len(columns))
    )
    return split_lines.select(
        *(empty_to_null(value).alias(name) for value, name in zip(values, columns)),
        *passthrough_columns
    )

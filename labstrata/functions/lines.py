"""Column expressions for parsing file names and delimited lines; see `labstrata.dialect` for the format."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

from labstrata import dialect
from labstrata.functions.text import extract_first_group


def is_csv(file_name: Column) -> Column:
    """Return whether the file is a top-level CSV file; the extension is case-sensitive."""
    return file_name.endswith(dialect.EXTENSION) & ~file_name.contains("/")


def table_of(file_name: Column) -> Column:
    """Return the target table name for a file, or null if the file name doesn't match the pattern."""
    return lower(extract_first_group(file_name, dialect.FILE_NAME_PATTERN))


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return trim(line) == ""


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte-order mark."""
    return regexp_replace(line, rf"\A{dialect.BYTE_ORDER_MARK}", "")


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes skip the field regex."""
    terminated_line = concat(line, lit(dialect.SEPARATOR))
    matched_fields = regexp_extract_all(terminated_line, lit(dialect.FIELD_PATTERN), 1)
    return when(line.contains('"'), matched_fields).otherwise(
        split(line, re.escape(dialect.SEPARATOR))
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape the quotes inside it."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner_text, lit('\\"'), lit('"'))).otherwise(field)

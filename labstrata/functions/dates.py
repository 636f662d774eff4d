"""Date parsing and date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from labstrata.functions.text import is_full_match

SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"


def parse_day(text: Column) -> Column:
    """Strictly parse a `dd/MM/yyyy` or `yyyy-MM-dd` date, returning null if it is invalid."""
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return (
        when(is_full_match(text, rf"[0-9][0-9]/[0-9][0-9]/{_YEAR_PATTERN}"), iso_text)
        .when(is_full_match(text, rf"{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]"), text)
        .try_cast("date")
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def utc_midnight(day: Column) -> Column:
    """Return the date's midnight UTC timestamp; these timestamps are always whole days apart."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )

"""Parsing of numeric results, detection limits, reference ranges and birth years."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    lit,
    log1p,
    replace,
    rint,
    signum,
    substring_index,
    when,
)

from labstrata.functions.text import WHITE_SPACE, extract_first_group, is_full_match

# A numeric result: up to nine integer digits and six decimals, with a decimal point or comma.
NUMBER_PATTERN = r"-?[0-9]{1,9}(?:[.,][0-9]{1,6})?"

# Fixed-point scale: every NUMBER_PATTERN value scales to an integer that a double represents exactly.
MILLION = 1_000_000


def _to_double(number: Column) -> Column:
    return replace(number, lit(","), lit(".")).cast("double")


def parse_number(result: Column) -> Column:
    """Parse a numeric result like `13,4`, or return null. The input need not be cleaned first."""
    trimmed = extract_first_group(
        result, f"[{WHITE_SPACE}]*+({NUMBER_PATTERN})[{WHITE_SPACE}]*+"
    )
    return _to_double(
        when(is_full_match(result, NUMBER_PATTERN), result).otherwise(trimmed)
    )


def parse_limit(result: Column) -> Column:
    """Parse the detection limit from a cleaned result like `<0,3` or `> 6000`, or return null."""
    has_comparator = result.startswith("<") | result.startswith(">")
    return _to_double(
        when(has_comparator, extract_first_group(result, f"[<>] ?({NUMBER_PATTERN})"))
    )


def parse_range(reference_range: Column) -> tuple[Column, Column]:
    """Parse `L a H`, `> L` or `< H` into lower and upper bounds; a missing bound is null."""
    is_malformed = ~is_full_match(
        reference_range, f"(?:{NUMBER_PATTERN} a|[<>]) {NUMBER_PATTERN}"
    )
    first_token, last_token = (
        substring_index(reference_range, " ", index) for index in (1, -1)
    )
    lower_bound = (
        when(is_malformed, None)
        .when(first_token == ">", last_token)
        .when(first_token != "<", first_token)
    )
    upper_bound = when(is_malformed, None).when(first_token != ">", last_token)
    return _to_double(lower_bound), _to_double(upper_bound)


def age_in(year: int, birth_year: Column) -> Column:
    """Compute the age in `year` from a birth year string; null if the string isn't a decimal number."""
    numeric_text = extract_first_group(
        birth_year, r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*"
    )
    return year - numeric_text.cast("double")


def to_fixed_point(value: Column) -> Column:
    """Scale a parsed value to a whole number so that sums don't depend on row order."""
    return rint(value * MILLION)


def exact_mean(value: Column) -> Column:
    """Return the mean of parsed values, independent of partitioning as long as their sum is below 9e9."""
    return avg(to_fixed_point(value)) / MILLION


def signed_log(value: Column) -> Column:
    """Apply a signed log1p transform, which stays finite for zero and negative values."""
    return signum(value) * log1p(F.abs(value))

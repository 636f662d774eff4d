"""Row cleaning and validation based on the rules declared in a table spec."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.types import StringType

from labstrata.functions.text import is_filled
from labstrata.specs import TableSpec


def apply_cleaning_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply each of the spec's cleaning rules to its column."""
    return df.withColumns(
        {name: rule.apply(col(name)) for name, rule in spec.cleaning.items()}
    )


def is_valid(df: DataFrame, spec: TableSpec) -> Column:
    """Return a non-null predicate for whether a raw row will have all required fields after cleaning.

    The predicate reads raw columns, so it is pushed down to the Parquet scan and nothing is cleaned twice.
    """
    return reduce(and_, _required_field_checks(df, spec).values(), lit(True))


def missing_fields(df: DataFrame, spec: TableSpec) -> Column:
    """Return a raw row's missing required fields as a comma-separated string, in declared order."""
    return concat_ws(
        ",",
        *(
            when(~check, name)
            for name, check in _required_field_checks(df, spec).items()
        )
    )


def valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the cleaned rows that have all required fields, keeping duplicates."""
    return apply_cleaning_rules(df.filter(is_valid(df, spec)), spec)


def rejected_rows(
    df: DataFrame, spec: TableSpec, keep_repeats: bool = False
) -> DataFrame:
    """Return the cleaned rows missing a required field, deduplicated unless `keep_repeats` is set."""
    rejected = apply_cleaning_rules(df.filter(~is_valid(df, spec)), spec)
    return rejected if keep_repeats else rejected.distinct()


def _required_field_checks(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Build a predicate per required field: non-null and non-empty for strings, non-null otherwise."""
    string_cols = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }

    def is_present(name: str) -> Column:
        if name in spec.cleaning:
            return spec.cleaning[name].leaves_text(col(name))
        return (
            is_filled(col(name))
            if name.lower() in string_cols
            else col(name).isNotNull()
        )

    return {name: is_present(name) for name in spec.required}

"""DataFrame reshaping helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def quoted(name: str) -> str:
    """Quote a column name for Spark, since source headers may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def align_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly `columns`, adding any missing ones as null string columns."""
    existing_cols = set(rows.columns)
    null_string = lit(None).cast("string")
    return rows.select(
        *(
            quoted(name) if name in existing_cols else null_string.alias(name)
            for name in columns
        )
    )


def parse_and_drop_nulls(rows: DataFrame, **parsed_cols: Column) -> DataFrame:
    """Add the parsed columns and drop rows where any of them is null.

    A plain filter would be pushed down below the projection and parse every string twice. Passing
    the values through a single-element generator blocks that predicate pushdown.
    """
    generator = inline(
        array(struct(*(value.alias(name) for name, value in parsed_cols.items())))
    )
    return rows.select("*", generator).dropna(subset=list(parsed_cols))

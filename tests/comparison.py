"""Comparing a query's rows with those of a SQL statement."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from labstrata.plans.sql import with_common_ctes


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory database with a view of each table in a data folder."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        files = f"{file}/*.parquet" if file.is_dir() else str(file)
        connection.read_parquet(files).create_view(file.stem)
    return connection


def select(data_dir: str, query: str) -> list[tuple]:
    """The rows of a query, which may use the statements' common tables."""
    return create_duckdb_connection(data_dir).sql(with_common_ctes(query)).fetchall()


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """The same column names, types and rows, in any order of rows."""
    found = actual.toArrow()
    expected = create_duckdb_connection(data_dir).sql(statement).to_arrow_table()
    assert _column_types(found) == _column_types(expected)
    assert found.num_rows == expected.num_rows
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert found_row == expected_row or all(
            map(_is_close, found_row, expected_row)
        ), f"{found_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Floats are sorted last, so that rounding can't change the order."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=repr)


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-9)
    return found == expected

"""Helpers for running catalog queries on inputs small enough to verify the results by hand."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from labstrata.plans.catalog import QUERIES
from tests.builders import EXAM_SCHEMA, DEFAULT_LOAD_DATE, PATIENT_SCHEMA, exam

LINE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "delivered_on": pa.date32(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }
)


def day(offset: int) -> date:
    """Return the date `offset` days after the default load date (Monday, 2024-03-04)."""
    return DEFAULT_LOAD_DATE + timedelta(offset)


def result(patient_id, day_offset, value, **overrides):
    """Build an exam record with the given result, collected on `day(day_offset)`."""
    return exam(
        patient_id, dt_coleta=str(day(day_offset)), de_resultado=str(value), **overrides
    )


def virus_test_result(patient_id, day_offset, is_positive):
    return result(
        patient_id,
        day_offset,
        "detectado" if is_positive else "não detectado",
        de_analito="COVID-19 PCR",
    )


def run_query(spark, folder, name, exams=(), patients=(), files=None, columns=""):
    """Run the named query and return its rows as sorted tuples, with floats rounded to six decimal places.

    `files` maps (file name, delivery day offset) to the file's lines.
    `columns` is a space-separated list of columns to select; all are returned by default.
    """
    stage_lines = [
        dict(zip(LINE_SCHEMA.names, (file_name, day(day_offset), line_no, line_text)))
        for (file_name, day_offset), lines in (files or {}).items()
        for line_no, line_text in enumerate(lines, start=1)
    ]
    tables = {
        "exames": (exams, EXAM_SCHEMA),
        "pacientes": (patients, PATIENT_SCHEMA),
        "stage_lines": (stage_lines, LINE_SCHEMA),
    }
    for table, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{table}.parquet"
        )
    result_rows = (
        QUERIES[name](spark, str(folder)).select(*columns.split() or "*").collect()
    )
    rounded = [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in result_rows
    ]
    return sorted(
        rounded, key=lambda row: [(value is not None, value) for value in row]
    )

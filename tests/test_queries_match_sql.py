"""Verify that each query with a reference SQL statement returns the same results as that statement.

On small tables, Spark planning and scheduling dominate the runtime, so the selected cases run
concurrently in separate sessions. Each test waits for its own case and reports the result.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from labstrata.lake.ingest import NoInputError
from labstrata.lake.run import JobFailedError
from labstrata.plans.catalog import QUERIES
from labstrata.plans.sql import load_statements
from tests.comparison import assert_matches_sql

SQL_STATEMENTS = load_statements()

# Run the edge-case dataset with automatic broadcast joins disabled to exercise large-table plans,
# and in a time zone where daylight saving transitions skip midnight.
EDGE_CASE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Santiago",
}

EMPTY_INPUT_ROW_COUNTS = {
    "normalize_raw_layer": 4,
    "raw_column_profile": 15,
    "erase_patients": 9,
}
EMPTY_INPUT_ERRORS = {
    "lake_run_from_archives": (JobFailedError, "no CSV file"),
    "lake_run_restart": (JobFailedError, "no CSV file"),
    "ingest_archives_to_raw": (NoInputError, "no CSV file"),
    "ingest_archives_with_stage": (NoInputError, "no CSV file"),
    "ingest_stage_to_raw": (NoInputError, "no CSV file"),
    "stream_lake_run": (FileNotFoundError, "no table"),
}

CASES = [
    *((tables, name) for tables in ("medium", "awkward") for name in SQL_STATEMENTS),
    *(("empty", name) for name in QUERIES),
]


def check(spark, tables, data_dir, name):
    if tables == "awkward":
        for setting, value in EDGE_CASE_SETTINGS.items():
            spark.conf.set(setting, value)
    if tables != "empty":
        assert_matches_sql(
            QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
        )
    elif name in EMPTY_INPUT_ERRORS:
        error_type, message = EMPTY_INPUT_ERRORS[name]
        with pytest.raises(error_type, match=message):
            QUERIES[name](spark, data_dir)
    else:
        assert len(
            QUERIES[name](spark, data_dir).collect()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)

    def submit_case(tables, name):
        return pool.submit(
            check,
            spark.newSession(),
            tables,
            request.getfixturevalue(f"{tables}_dir"),
            name,
        )

    yield {
        (case["tables"], case["name"]): submit_case(**case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_expected_result(outcomes, tables, name):
    outcomes[tables, name].result()

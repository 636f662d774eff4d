"""Test the corpus queries that can be expressed in SQL against their reference SQL."""

import pytest

from labstrata.llm import queries
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_overlap",
        "without_boilerplate",
        "without_repeats",
        "nearest_embeddings",
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_dir),
        queries.get_reference_sql(name),
        medium_dir,
    )

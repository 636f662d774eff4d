"""Test sharded training with parameter averaging."""

import numpy as np
import pytest

from labstrata.llm.training import train_with_parameter_averaging
from tests.llm.corpora import create_documents_df


@pytest.mark.parametrize(
    ("shard_rows", "shard_bytes", "expected_rows"),
    [(1000, 10**6, 400), (100, 10**6, 100), (1000, 50_000, 50)],
)
def test_shard_size_respects_row_and_byte_limits(
    spark, shard_rows, shard_bytes, expected_rows
):
    sample_df = create_documents_df(spark, [f"{i:01000}" for i in range(400)]).select(
        "text"
    )
    avg_rows, total_weight = train_with_parameter_averaging(
        sample_df, lambda shard: np.array([len(shard), 1]), 2, shard_rows, shard_bytes
    )
    assert avg_rows == pytest.approx(
        expected_rows, rel=0.1
    ) and total_weight == pytest.approx(1)

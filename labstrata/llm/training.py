"""Distributed training and persistence for linear text models.

McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", NAACL 2010.
"""

import io
from collections.abc import Callable
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from labstrata.llm.frames import bounded_sample, settle
from labstrata.llm.words import release_memory

# Each task holds a full shard and its features in memory, so long texts are spread over more shards.
SHARD_BYTES = 16 << 20


class ArrayModel:
    """Base class for model dataclasses whose fields are arrays that don't grow with the corpus."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table. The path must not already exist."""
        serialized = []
        for array in vars(self).values():
            np.save(buffer := io.BytesIO(), array, allow_pickle=False)
            serialized.append(buffer.getvalue())
        spark.createDataFrame(
            pa.table({"field": list(vars(self)), "content": serialized})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at `path`."""
        return cls(
            **{
                field: np.load(io.BytesIO(content))
                for field, content in spark.read.parquet(path).collect()
            }
        )


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str,
    text: str,
    label: str,
    max_rows: int,
) -> DataFrame:
    """Return distinct pairs of `text` and `label` (0 or 1) for at most `max_rows` labelled ids.

    The labels are sampled first and broadcast to avoid shuffling the corpus. Rows with
    a null id, label or text are dropped.
    """
    label_df = labels.select(
        col(id_column).alias("id"),
        col(label).cast("boolean").cast("int").alias("label"),
    )
    sampled_labels = broadcast(bounded_sample(label_df.dropna(), max_rows))
    texts = documents.select(
        col(id_column).alias("id"), col(text).alias("text")
    ).dropna()
    return settle(
        texts.join(sampled_labels, "id")
        .select(make_valid_utf8("text").alias("text"), "label")
        .distinct()
    )


def train_with_parameter_averaging(
    sample: DataFrame,
    train_fn: Callable[[pa.Table], np.ndarray],
    num_weights: int,
    shard_rows: int,
    shard_bytes: int = SHARD_BYTES,
) -> np.ndarray:
    """Train one model per shard and average the weight vectors, weighted by shard row count.

    Each shard holds up to roughly `shard_rows` rows and `shard_bytes` bytes of `text`. Rows are sharded
    and sorted by their hash, so the model doesn't depend on the input partitioning. Returns zeros for
    an empty sample.
    """
    num_rows, text_bytes = sample.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    num_shards = max(1, ceil(num_rows / shard_rows), ceil(text_bytes / shard_bytes))

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = (
            train_fn(shard.sort_by("draw").combine_chunks()).astype(np.float64)
            * len(shard)
            / num_rows
        )
        nonzero_indices = np.flatnonzero(weights)
        release_memory()
        return pa.table({"index": nonzero_indices, "weight": weights[nonzero_indices]})

    averaged = (
        sample.withColumn("draw", xxhash64(*sample.columns))
        .withColumn("shard", pmod("draw", num_shards))
        .groupBy("shard")
        .applyInArrow(train_shard, "index long, weight double")
        .groupBy("index")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(num_weights, np.float32)
    weights[averaged["index"].to_numpy()] = averaged["weight"].to_numpy()
    return weights

"""Persistence of fitted models, each a small set of parameters, as JSON on shared storage."""

from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from labstrata.sources.storage import Storage


class StoredModel:
    """Base class for dataclasses that hold a model's parameters."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to `folder`, overwriting any existing one."""
        Storage(spark).write_note(f"{folder}/model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model saved in `folder`."""
        parameters = Storage(spark).read_note(f"{folder}/model.json")
        if parameters is None:
            raise FileNotFoundError(f"There is no model in {folder}")
        return cls(**parameters)


def save_metrics(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    """Save a model's evaluation metrics on held-out data."""
    Storage(spark).write_note(f"{folder}/metrics.json", metrics)

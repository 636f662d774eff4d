"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from labstrata.plans.analyses import queries as analyses
from labstrata.plans.audits import queries as audits
from labstrata.plans.layers import queries as layers
from labstrata.plans.maintenance import queries as maintenance
from labstrata.plans.predictions import queries as predictions
from labstrata.plans.streams import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (layers, maintenance, audits, analyses, streams, predictions)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

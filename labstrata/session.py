"""Spark settings tuned for lab data, and a local session for running the data lake on one machine."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from labstrata.sources.tables import ROW_GROUP_SETTING

MIN_SPLIT_SETTING = "spark.sql.files.openCostInBytes"

SMALL_SPLIT_DEFAULTS = {MIN_SPLIT_SETTING: "512k", ROW_GROUP_SETTING: "250000"}


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Configure small file splits and row groups without overriding existing session settings.

    Spark's default minimum split of 4 MB holds over half a million lab rows, so a weekly load would
    use only a few cores. Splits are unchanged for tables large enough to use all cores.
    """
    for key, value in SMALL_SPLIT_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with minimal logging, and shuffles and file splits sized for `cores`."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        # The jobs run many short queries, so cache their generated code and reuse it across streams.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("labstrata")
    spark = builder.config(map=defaults | dict(settings or {})).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return with_small_splits(spark)

"""Per-job Spark configuration overrides that don't affect concurrent jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Read each file unsplit in its own task, and write partitioned output without sorting the rows.
ONE_FILE_PER_PARTITION = {
    "spark.sql.files.maxPartitionBytes": str(1 << 40),
    "spark.sql.files.openCostInBytes": str(1 << 40),
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply configuration overrides, leaving the original unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session

"""End-to-end incremental pipeline run across all layers."""

from pyspark.sql import SparkSession

from labstrata.hospital import exams_by_patient
from labstrata.lake.config import LakeConfig
from labstrata.lake.run import reported_job
from labstrata.streaming.inbox import Inbox
from labstrata.streaming.ingest import ingest_arrivals
from labstrata.streaming.layers import curate_and_publish_arrivals


def run_incrementally(spark: SparkSession, lake: LakeConfig, year: int) -> None:
    """Load new files from the stage's daily subfolders into the raw, curated and service layers.

    Ages in new service rows are computed as of `year`; existing rows are not updated. Do not mix
    incremental and snapshot runs on one lake, as snapshots overwrite the raw tables the stream reads.
    """
    with reported_job("ingest"):
        ingest_arrivals(spark, lake)
    with reported_job("normalize and publish"):
        curate_and_publish_arrivals(
            spark, Inbox(lake.raw), lake, exams_by_patient(year)
        )

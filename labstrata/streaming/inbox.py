"""File-based streaming source that feeds raw rows to the streaming jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DateType, StringType, StructField, StructType

from labstrata.functions.dates import utc_midnight
from labstrata.operators import curation
from labstrata.operators.shapes import union_by_name
from labstrata.sources.storage import Storage
from labstrata.sources.tables import read_saved_schema
from labstrata.specs import LOAD_DATE, TableSpec

# Files keep the sender's modification time, so maxFileAge must never exclude one.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A source directory with one subfolder of Parquet loads per raw table, plus a load clock.

    An append-only raw layer, such as the one written by `ingest_arrivals`, can be used as an inbox.

    Attributes:
        max_batch_bytes: size above which a table's file backlog is split into multiple micro-batches.
        max_batch_rows: row count above which jobs that need whole loads in order split a backlog
            at load boundaries.
    """

    root: str
    max_batch_bytes: int = 64 << 30
    max_batch_rows: int = 4_000_000_000

    def folder(self, spec: TableSpec) -> str:
        """Return the input directory for a table's loads."""
        return f"{self.root}/{spec.name}"

    def stream(
        self, spark: SparkSession, spec: TableSpec, in_load_order: bool = False
    ) -> DataFrame:
        """Stream a table's raw rows with its declared columns, load date and any columns added since.

        Args:
            in_load_order: read all available files as one micro-batch. Spark splits a backlog by file
                modification time, which could put a later load before an earlier one, or a clock
                tick before both.
        """
        declared_schema = StructType(
            [StructField(name, StringType()) for name in spec.columns]
        )
        schema = read_saved_schema(
            Storage(spark), self.folder(spec)
        ) or declared_schema.add(LOAD_DATE, DateType())
        rate_limit_options = (
            {} if in_load_order else {"maxBytesPerTrigger": self.max_batch_bytes}
        )
        return _read_parquet_stream(
            spark, self.folder(spec), schema, **rate_limit_options
        )

    def valid_rows(
        self, spark: SparkSession, spec: TableSpec, in_load_order: bool = False
    ) -> DataFrame:
        """Stream the cleaned rows that pass the table's validation rules."""
        return curation.valid_rows(self.stream(spark, spec, in_load_order), spec)

    def advance_clock(self, spark: SparkSession, complete_through: date) -> None:
        """Write a clock tick marking all loads through the given date as complete.

        Watermarks only advance on new rows, so without this an idle or finished feed would never
        close its last weekly windows.
        """
        tick_df = spark.range(1, numPartitions=1).select(
            lit(complete_through).alias("complete_through")
        )
        tick_df.write.parquet(self._clock, mode="append")

    def ticks(self, spark: SparkSession) -> DataFrame:
        """Stream the `complete_through` dates written by `advance_clock`."""
        return _read_parquet_stream(
            spark, self._clock, StructType().add("complete_through", DateType())
        )

    def with_watermark(
        self, df: DataFrame, event_time_column: str, delay_days: int
    ) -> DataFrame:
        """Apply a watermark that advances with both event time and the inbox's load clock."""
        ticks_df = self.ticks(df.sparkSession).select(
            utc_midnight(col("complete_through")).alias(event_time_column),
            lit(True).alias("is_tick"),
        )
        # observe() blocks predicate pushdown, so ticks advance the watermark before being filtered out.
        return (
            union_by_name([df, ticks_df])
            .withWatermark(event_time_column, f"{delay_days} days")
            .observe(event_time_column, count("is_tick").alias("ticks"))
            .filter(col("is_tick").isNull())
            .drop("is_tick")
        )

    @property
    def _clock(self) -> str:
        return f"{self.root}/_control/load_clock"


def _read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: int
) -> DataFrame:
    Storage(spark).make_folder(folder)
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=UNLIMITED_FILE_AGE, **options)
        .parquet(folder)
    )

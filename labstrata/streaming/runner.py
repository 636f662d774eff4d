"""Helpers that run streaming queries over all available data and checkpoint them in the lake."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter

from labstrata.lake.config import LakeConfig
from labstrata.sources.replay import split_loads
from labstrata.sources.scratch import release_materialized, materialize
from labstrata.sources.storage import Storage

# Use off-heap RocksDB state with changelog checkpointing, unless the session overrides these settings.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, str], None]


def handle_batches(
    df: DataFrame, lake: LakeConfig, job: str, handler: BatchHandler
) -> None:
    """Call `handler` with each micro-batch of a stateless stream and a unique name that is stable across replays.

    The name includes the query ID, so a job started from a fresh checkpoint isn't mistaken for a replay.
    """
    _run_to_completion(
        df.sparkSession, lake, {job: _for_each_batch(df, lake, job, handler)}, {}
    )


def handle_loads(
    df: DataFrame,
    load_date: Column,
    max_rows: int,
    lake: LakeConfig,
    job: str,
    handler: BatchHandler,
) -> None:
    """Like `handle_batches`, but split each micro-batch into chunks of whole loads, oldest first.

    A chunk has at most `max_rows` rows unless it is a single load. The cutoffs are persisted before the
    first chunk is processed, so a replay produces the same chunks even if the limit has changed.
    """

    def process_in_chunks(batch: DataFrame, name: str) -> None:
        storage = Storage(batch.sparkSession)
        cutoffs_path = f"{checkpoint_location(lake, job)}/cutoffs/{name}"
        backlog_df = materialize(
            batch.withColumn("_load", coalesce(load_date, lit(date.max)))
        )
        if not storage.exists(cutoffs_path):
            row_counts = dict(backlog_df.groupBy("_load").count().collect())
            storage.write_note(
                cutoffs_path,
                [
                    cutoff.isoformat()
                    for cutoff in _compute_cutoffs(row_counts, max_rows)
                ],
            )
        cutoffs = [*map(date.fromisoformat, storage.read_note(cutoffs_path)), date.max]
        for index, chunk_df in enumerate(split_loads(backlog_df, cutoffs, "_load")):
            handler(chunk_df.drop("_load"), f"{name}-{index}" if index else name)
        release_materialized(backlog_df)

    handle_batches(df, lake, job, process_in_chunks)


def handle_updates(
    df: DataFrame, lake: LakeConfig, job: str, handler: BatchHandler
) -> None:
    """Like `handle_batches`, but for a streaming aggregation in update output mode.

    State is only committed when a micro-batch is evaluated, so each one is fully materialized, even if
    `handler` detects a replay and skips it.
    """

    def materialize_and_process(batch: DataFrame, name: str) -> None:
        materialized_df = materialize(batch)
        handler(materialized_df, name)
        release_materialized(materialized_df)

    spark = df.sparkSession
    writer = _for_each_batch(df, lake, job, materialize_and_process)
    _run_to_completion(
        spark, lake, {job: writer.outputMode("update")}, _state_store_settings(spark)
    )


def append_to_service(streams: Mapping[str, DataFrame], lake: LakeConfig) -> None:
    """Append each stream's finalized rows exactly once to the service table named by its key."""
    spark = next(iter(streams.values())).sparkSession
    writers = {
        table: df.writeStream.format("parquet").option(
            "path", lake.service_table(table)
        )
        for table, df in streams.items()
    }
    _run_to_completion(spark, lake, writers, _state_store_settings(spark))


def checkpoint_location(lake: LakeConfig, job: str) -> str:
    """Return the checkpoint directory for a job's offsets and state."""
    return f"{lake.control}/progress/{job}"


def _compute_cutoffs(row_counts: Mapping[date, int], max_rows: int) -> list[date]:
    """Return the last load date of every chunk except the final one, given the row count per load."""
    cutoffs, chunk_size, previous_date = [], 0, None
    for load_date, row_count in sorted(row_counts.items()):
        if chunk_size and chunk_size + row_count > max_rows:
            cutoffs.append(previous_date)
            chunk_size = 0
        chunk_size = chunk_size + row_count
        previous_date = load_date
    return cutoffs


def _for_each_batch(
    df: DataFrame, lake: LakeConfig, job: str, handler: BatchHandler
) -> DataStreamWriter:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_metadata = Storage(batch.sparkSession).read_note(
            f"{checkpoint_location(lake, job)}/metadata"
        )
        handler(batch, f"{query_metadata['id']}-{batch_id}")

    return df.writeStream.foreachBatch(process_batch)


def _run_to_completion(
    spark: SparkSession,
    lake: LakeConfig,
    writers: Mapping[str, DataStreamWriter],
    settings: Mapping[str, str],
) -> None:
    """Run the queries concurrently until they finish. All are stopped on exit, even if one fails."""
    with ExitStack() as stack:
        queries = []
        with _override_session_settings(spark, settings):
            for job, writer in writers.items():
                query = writer.trigger(availableNow=True).start(
                    checkpointLocation=checkpoint_location(lake, job)
                )
                stack.callback(query.stop)
                queries.append(query)
        for query in queries:
            query.awaitTermination()


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, preferring session values over the defaults.

    The number of state partitions is fixed at the session's shuffle partition count on the job's first run.
    """
    return {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_DEFAULTS.items()
    }


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries copy them on start, so they can be restored right after."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

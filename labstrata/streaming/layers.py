"""Incremental updates of the curated and service layers from raw streams.

These jobs use the target table itself as their state. Duplicates can arrive any number of loads later,
so a state store would need a second copy of the whole table and could never evict any of it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from labstrata.concurrency import run_concurrently
from labstrata.hospital import EXAMS
from labstrata.lake.config import HOT, REJECTED, LakeConfig
from labstrata.lake.merge import collection_month
from labstrata.lake.publish import prepare_service_entities, write_service
from labstrata.lake.refresh import compute_service_delta
from labstrata.operators.curation import rejected_rows, valid_rows
from labstrata.operators.shapes import align_columns, quoted, union_by_name
from labstrata.operators.winners import drop_existing_keys
from labstrata.sources.changes import apply_once
from labstrata.sources.stored import StoredTable
from labstrata.sources.tables import table_exists, read_table, write_tables
from labstrata.specs import LOAD_DATE, ServiceSpec, TableSpec
from labstrata.streaming.inbox import Inbox
from labstrata.streaming.runner import handle_batches, handle_loads


def curate_arrivals(
    spark: SparkSession, inbox: Inbox, lake: LakeConfig, spec: TableSpec
) -> None:
    """Append valid rows to the table's hot zone and previously unseen invalid rows to its rejected zone."""

    def process_batch(batch: DataFrame, name: str) -> None:
        _append_curated(batch, name, lake, spec)

    handle_batches(
        inbox.stream(spark, spec), lake, f"curate-{spec.name}", process_batch
    )


def publish_arrivals(
    spark: SparkSession, inbox: Inbox, lake: LakeConfig, spec: ServiceSpec
) -> None:
    """Join incoming facts with the curated entities and append to the service table and its extracts."""
    facts = inbox.stream(spark, spec.facts)
    entities = prepare_service_entities(
        read_table(spark, lake.curated_table(spec.entities.name)), facts.columns, spec
    )

    def process_batch(batch: DataFrame, name: str) -> None:
        def stage_changes(staging: str) -> None:
            write_service(
                entities.join(valid_rows(batch, spec.facts).drop(*spec.dropped)),
                spec,
                staging,
            )

        apply_once(batch.sparkSession, lake.service, name, stage_changes)

    handle_batches(facts, lake, f"publish-{spec.name}", process_batch)


def curate_and_publish_arrivals(
    spark: SparkSession, inbox: Inbox, lake: LakeConfig, spec: ServiceSpec
) -> None:
    """Update both layers to match a full rebuild, regardless of the arrival order of facts and entities.

    Each micro-batch is published before it is curated. This ensures that the hot zones it is joined
    with contain exactly the earlier batches, even when it is replayed after an interruption.
    """
    tables = (spec.facts, spec.entities)

    def process_batch(batch: DataFrame, name: str) -> None:
        raw_dfs = {
            table.name: batch.dropna(subset=table.name).select(f"{table.name}.*")
            for table in tables
        }

        def get_existing_and_new(table: TableSpec) -> tuple[DataFrame, DataFrame]:
            new_df = valid_rows(raw_dfs[table.name], table)
            return (
                _read_with_batch_schema(new_df, lake.curated_table(table.name)),
                new_df,
            )

        def stage_changes(staging: str) -> None:
            delta = compute_service_delta(
                *get_existing_and_new(spec.facts),
                *get_existing_and_new(spec.entities),
                spec,
            )
            write_service(delta, spec, staging)

        apply_once(batch.sparkSession, lake.service, name, stage_changes)
        append_tasks = [
            partial(_append_curated, raw_dfs[table.name], name, lake, table)
            for table in tables
        ]
        run_concurrently(batch.sparkSession, append_tasks)

    stream_df = union_by_name(
        inbox.stream(spark, table).select(struct("*").alias(table.name))
        for table in tables
    )
    handle_batches(stream_df, lake, f"curate-and-publish-{spec.name}", process_batch)


def first_arrivals(lake: LakeConfig) -> StoredTable:
    """Return the table of deduplicated exams maintained by `deduplicate_exams`."""
    return StoredTable(
        lake.curated_table(EXAMS.name, "first_arrivals"), shard=collection_month
    )


def deduplicate_exams(spark: SparkSession, inbox: Inbox, lake: LakeConfig) -> None:
    """Append each distinct valid exam once, with its earliest load date. Loads must arrive in order."""

    def keep_earliest_load(df: DataFrame) -> DataFrame:
        return df.groupBy(*EXAMS.columns).agg(F.min(LOAD_DATE).alias(LOAD_DATE))

    def process_batch(batch: DataFrame, name: str) -> None:
        first_arrivals(lake).append_new(batch, EXAMS.columns, name, keep_earliest_load)

    exams = inbox.valid_rows(spark, EXAMS, in_load_order=True).select(
        *EXAMS.columns, LOAD_DATE
    )
    handle_loads(
        exams,
        F.col(LOAD_DATE),
        inbox.max_batch_rows,
        lake,
        "deduplicate",
        process_batch,
    )


def _append_curated(
    batch: DataFrame, name: str, lake: LakeConfig, spec: TableSpec
) -> None:
    def stage_changes(staging: str) -> None:
        rejected_df = rejected_rows(batch, spec)
        path = lake.curated_table(spec.name, REJECTED)
        if table_exists(batch.sparkSession, path):
            # The load date is part of the deduplication key, so only rows in the batch's date range can match.
            load_date_range = batch.agg(F.min(LOAD_DATE), F.max(LOAD_DATE)).first()
            existing_df = _read_with_batch_schema(rejected_df, path).filter(
                F.col(LOAD_DATE).between(*load_date_range)
            )
            rejected_df = drop_existing_keys(
                rejected_df, existing_df, [quoted(col) for col in rejected_df.columns]
            )
        write_tables(
            {
                f"{staging}/{HOT}": valid_rows(batch, spec),
                f"{staging}/{REJECTED}": rejected_df,
            }
        )

    apply_once(batch.sparkSession, lake.curated_folder(spec.name), name, stage_changes)


def _read_with_batch_schema(batch: DataFrame, path: str) -> DataFrame:
    """Read a table aligned to the batch's columns, including new ones. A missing table is read as empty."""
    if not table_exists(batch.sparkSession, path):
        return batch.filter(lit(False))
    return align_columns(read_table(batch.sparkSession, path), batch.columns)

"""Roll back a faulty load from all layers."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labstrata.concurrency import run_concurrently
from labstrata.functions.hashing import fingerprint
from labstrata.functions.text import empty_to_null
from labstrata.lake.config import HOT, REJECTED, LakeConfig
from labstrata.lake.refresh import compute_service_delta
from labstrata.operators.screening import KeyFilter
from labstrata.operators.shapes import align_columns, quoted
from labstrata.sources.changes import apply_once, complete_pending_commits
from labstrata.sources.in_place import DELETE_FLAG_COLUMN, read_files, remove_rows
from labstrata.sources.scratch import materialize
from labstrata.sources.settings import ONE_FILE_PER_PARTITION, clone_session
from labstrata.sources.storage import Storage
from labstrata.sources.tables import (
    collect_relative_file_paths,
    read_table,
    rebalance_partitions,
    write_without_shuffle,
)
from labstrata.specs import LOAD_DATE, ServiceSpec


def retract_load(
    spark: SparkSession, lake: LakeConfig, spec: ServiceSpec, load_date: date
) -> None:
    """Remove one load's facts and entities from every layer, as if it had never been ingested.

    Service rows have no load date, so the rows that the load added are first recomputed from the hot
    zones and subtracted as a multiset. Only then is the load deleted from the other layers.
    A journal ensures that an interrupted retraction completes, without subtracting twice, before the
    next one starts. `spec` must be the one that the service table was published with.
    """
    storage = Storage(spark)
    journal_path = f"{lake.control}/retraction.json"

    def apply_retraction(journal: dict) -> None:
        day = date.fromisoformat(journal["load_date"])
        apply_once(
            spark,
            lake.service,
            journal["change"],
            partial(_stage_service_retraction, spark, lake, spec, day),
        )
        _remove_from_lower_layers(spark, lake, spec, day)
        storage.write_note(journal_path, None)

    if pending_journal := storage.read_note(journal_path):
        apply_retraction(pending_journal)
    journal = {
        "load_date": load_date.isoformat(),
        "change": f"retract-{load_date}-{uuid.uuid4().hex}",
    }
    storage.write_note(journal_path, journal)
    apply_retraction(journal)


def _stage_service_retraction(
    spark: SparkSession, lake: LakeConfig, spec: ServiceSpec, day: date, staging: str
) -> list[str]:
    """Rewrite the affected files to `staging` without the load's rows, and return the files to replace.

    Only rows that may match one of the load's rows are shuffled. All others are copied file by file.
    """
    delta_inputs = []
    is_retracted = col(LOAD_DATE) == day
    for table in (spec.facts, spec.entities):
        hot = read_table(spark, lake.curated_table(table.name))
        delta_inputs += [hot.filter(~is_retracted), hot.filter(is_retracted)]
    delta = compute_service_delta(*delta_inputs, spec)
    string_partition_columns = [
        name for name in spec.partition_by if dict(delta.dtypes)[name] == "string"
    ]
    delta = materialize(
        delta.withColumns(
            {name: empty_to_null(col(name)) for name in string_partition_columns}
        )
    )

    def stage_deletes(
        table: str, deletes: DataFrame, partition_by: tuple[str, ...]
    ) -> list[str]:
        existing = read_table(spark, lake.service_table(table))
        deletes = align_columns(deletes, existing.columns)
        hash_columns = fingerprint(*map(quoted, existing.columns))
        delete_filter = KeyFilter.of(deletes, list(map(quoted, existing.columns)))
        matches = delete_filter.passing(
            existing.withColumn("_file", col("_metadata.file_path"))
        )
        matches = matches.withColumns(hash_columns).select(
            *hash_columns, col("_file").alias("file")
        )
        delete_hashes = (
            deletes.withColumns(hash_columns)
            .select(*hash_columns)
            .distinct()
            .hint("merge")
        )
        files = collect_relative_file_paths(
            matches.join(delete_hashes, list(hash_columns), "left_semi"), partition_by
        )
        if files:
            affected = read_table(
                clone_session(spark, ONE_FILE_PER_PARTITION),
                lake.service_table(table),
                files,
            )
            candidates, unmatched = delete_filter.split(affected)
            remaining = unmatched.unionByName(
                rebalance_partitions(candidates.exceptAll(deletes), partition_by)
            )
            write_without_shuffle(remaining, f"{staging}/{table}", partition_by)
        return [f"{table}/{file}" for file in files]

    jobs = [partial(stage_deletes, spec.name, delta, spec.partition_by)]
    for extract in spec.extracts:
        jobs.append(
            partial(
                stage_deletes,
                extract.name,
                delta.filter(col(extract.column) == extract.value),
                (),
            )
        )
    return [file for files in run_concurrently(spark, jobs) for file in files]


def _remove_from_lower_layers(
    spark: SparkSession, lake: LakeConfig, spec: ServiceSpec, day: date
) -> None:
    storage = Storage(spark)
    table_names = (spec.facts.name, spec.entities.name)

    def delete_load(path: str) -> None:
        if files := [f"{path}/{file}" for file in storage.data_files(path)]:
            remove_rows(
                read_files(spark, files),
                lambda df: df.withColumn(DELETE_FLAG_COLUMN, col(LOAD_DATE) == day),
            )

    for folder in (lake.raw, *map(lake.curated_folder, table_names)):
        complete_pending_commits(storage, folder)
    zone_paths = [
        lake.curated_table(name, zone)
        for name in table_names
        for zone in (HOT, REJECTED)
    ]
    run_concurrently(
        spark,
        [
            partial(delete_load, path)
            for path in (*map(lake.raw_table, table_names), *zone_paths)
        ],
    )

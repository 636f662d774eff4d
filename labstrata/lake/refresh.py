"""Incrementally refresh a service table with new loads."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labstrata.lake.publish import service_rows, write_service
from labstrata.operators.shapes import align_columns, union_by_name
from labstrata.sources.changes import apply_once, complete_pending_commits
from labstrata.sources.scratch import materialize
from labstrata.sources.storage import Storage
from labstrata.specs import LOAD_DATE, ServiceSpec

WATERMARK_FILE = "_loaded_through.json"


def refresh_service(
    facts: DataFrame,
    entities: DataFrame,
    spec: ServiceSpec,
    service_dir: str,
    cutoff_date: date,
) -> None:
    """Update a service table and its extracts with all valid rows loaded on or before `cutoff_date`.

    The loads up to that date must be complete. The delta is committed to the table and its extracts
    in a single change, together with the new watermark, so a repeated or overlapping refresh does
    not create duplicates.
    """
    spark = facts.sparkSession
    watermark = read_watermark(spark, spec, service_dir)
    if watermark is not None and watermark >= cutoff_date:
        return
    within_cutoff = col(LOAD_DATE) <= cutoff_date
    facts = facts.filter(within_cutoff)
    entities = entities.filter(within_cutoff)
    if watermark is None:
        delta = service_rows(facts, entities, spec)
    else:
        is_new = col(LOAD_DATE) > watermark
        delta = compute_service_delta(
            facts.filter(~is_new),
            facts.filter(is_new),
            entities.filter(~is_new),
            entities.filter(is_new),
            spec,
        )

    def stage_delta(staging: str) -> None:
        write_service(delta, spec, staging)
        Storage(spark).write_note(
            f"{staging}/{spec.name}/{WATERMARK_FILE}", cutoff_date.isoformat()
        )

    apply_once(
        spark, service_dir, f"refresh-{cutoff_date}-{uuid.uuid4().hex}", stage_delta
    )


def compute_service_delta(
    old_facts: DataFrame,
    new_facts: DataFrame,
    old_entities: DataFrame,
    new_entities: DataFrame,
    spec: ServiceSpec,
) -> DataFrame:
    """Return the join delta: new facts joined to all entities, plus old facts joined to new entities."""
    # Materialize for accurate size statistics, so a small set of new entities is broadcast and old facts aren't shuffled.
    new_entities = materialize(new_entities)
    return union_by_name(
        [
            service_rows(new_facts, union_by_name([new_entities, old_entities]), spec),
            service_rows(
                align_columns(old_facts, new_facts.columns),
                new_entities,
                spec,
                selective=True,
            ),
        ]
    )


def read_watermark(
    spark: SparkSession, spec: ServiceSpec, service_dir: str
) -> date | None:
    """Return the last load date covered by a refreshed service table, or None if the table doesn't exist."""
    storage = Storage(spark)
    complete_pending_commits(storage, service_dir)
    path = f"{service_dir}/{spec.name}"
    if not storage.exists(path):
        return None
    watermark = storage.read_note(f"{path}/{WATERMARK_FILE}")
    if watermark is None:
        raise ValueError(
            f"{path} was not built by refreshes, so the loads that it holds are unknown"
        )
    return date.fromisoformat(watermark)

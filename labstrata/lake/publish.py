"""The publish job: join hot-zone facts and entities into a partitioned service table and its extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labstrata.lake.config import LakeConfig
from labstrata.operators.joins import EntityLookup
from labstrata.sources.tables import read_table, write_table
from labstrata.specs import Extract, ServiceSpec


def publish(spark: SparkSession, lake: LakeConfig, spec: ServiceSpec) -> None:
    """Rebuild a service table and its extracts from the curated layer."""
    facts = read_table(spark, lake.curated_table(spec.facts.name))
    entities = read_table(spark, lake.curated_table(spec.entities.name))
    write_service(service_rows(facts, entities, spec), spec, lake.service)


def service_rows(
    facts: DataFrame, entities: DataFrame, spec: ServiceSpec, selective: bool = False
) -> DataFrame:
    """Inner join valid facts to valid entities. Set `selective` if many facts have no matching entity."""
    return prepare_service_entities(entities, facts.columns, spec, selective).join(
        facts.drop(*spec.dropped)
    )


def prepare_service_entities(
    entities: DataFrame,
    fact_columns: Sequence[str],
    spec: ServiceSpec,
    selective: bool = False,
) -> EntityLookup:
    """Build a lookup of valid entities with their published columns, ready to be joined with facts.

    Entity columns whose names collide with fact columns are prefixed with the entity table's name.
    """
    entities = entities.withColumns(
        {name: build_column() for name, build_column in spec.derived.items()}
    )
    entities = entities.drop(*spec.dropped)
    reserved_names = {name.lower() for name in fact_columns} - {spec.entity_key.lower()}
    renames = {
        name: f"{spec.entities.name}_{name}"
        for name in entities.columns
        if name.lower() in reserved_names
    }
    entities = entities.withColumnsRenamed(renames).withColumnRenamed(
        spec.entity_key, spec.fact_key
    )
    return EntityLookup(entities, [spec.fact_key], selective, packed=True)


def write_service(rows: DataFrame, spec: ServiceSpec, output_dir: str) -> None:
    """Write the service table and its extracts to `output_dir`.

    Extracts are read back from the written table, where their filters prune whole partitions, so
    the join runs only once.
    """
    path = f"{output_dir}/{spec.name}"
    write_table(rows, path, spec.partition_by)
    for extract in spec.extracts:
        write_extract(read_table(rows.sparkSession, path), extract, output_dir)


def write_extract(rows: DataFrame, extract: Extract, output_dir: str) -> None:
    """Write the service rows that match an extract's filter to `output_dir`."""
    write_table(
        rows.filter(col(extract.column) == extract.value),
        f"{output_dir}/{extract.name}",
    )

"""The normalize job: clean each raw table according to its spec and split it into hot and rejected zones."""

import logging
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from labstrata.hospital import TABLES
from labstrata.lake.config import HOT, REJECTED, LakeConfig
from labstrata.operators.curation import rejected_rows, valid_rows
from labstrata.operators.shapes import union_by_name
from labstrata.sources.tables import list_tables, read_table, write_tables
from labstrata.specs import TableSpec

log = logging.getLogger(__name__)


class UndeclaredTableError(LookupError):
    """Raised when the raw layer contains a table that has no spec."""


def normalize(
    spark: SparkSession, lake: LakeConfig, specs: Mapping[str, TableSpec] = TABLES
) -> None:
    """Curate every table in the raw layer."""
    curate_tables(spark, lake, find_raw_tables(spark, lake, specs))


def find_raw_tables(
    spark: SparkSession,
    lake: LakeConfig,
    specs: Mapping[str, TableSpec],
    strict: bool = True,
) -> list[TableSpec]:
    """Return the spec of each raw table. A table without a spec is an error if `strict`, otherwise skipped."""
    tables = [unquote(folder) for folder in list_tables(spark, lake.raw)]
    if not tables:
        raise FileNotFoundError(f"There is no table in {lake.raw}")
    if undeclared := ", ".join(table for table in tables if table not in specs):
        if strict:
            raise UndeclaredTableError(f"No rules are declared for: {undeclared}")
        log.warning(
            "These raw tables have no rules and are not curated: %s", undeclared
        )
    return [specs[table] for table in tables if table in specs]


def curate_tables(
    spark: SparkSession, lake: LakeConfig, specs: Iterable[TableSpec]
) -> None:
    """Curate the given raw tables. Nothing is written unless all of them can be opened."""
    curate(
        [(read_table(spark, lake.raw_table(spec.name)), spec) for spec in specs], lake
    )


def curate(tables: Iterable[tuple[DataFrame, TableSpec]], lake: LakeConfig) -> None:
    """Overwrite each table's hot and rejected zones from its raw rows. Only rejected rows are shuffled."""
    outputs = {}
    for raw_df, spec in tables:
        outputs[lake.curated_table(spec.name, HOT)] = valid_rows(raw_df, spec)
        outputs[lake.curated_table(spec.name, REJECTED)] = rejected_rows(raw_df, spec)
    write_tables(outputs)


def read_zones(spark: SparkSession, lake: LakeConfig, table: str) -> DataFrame:
    """Return the union of a curated table's hot and rejected zones, with a leading `zone` column."""
    return union_by_name(
        read_table(spark, lake.curated_table(table, zone)).select(
            lit(zone).alias("zone"), "*"
        )
        for zone in (HOT, REJECTED)
    )

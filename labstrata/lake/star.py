"""Serve exams to reporting tools as a star schema with surrogate keys that are stable across loads."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from labstrata.concurrency import run_concurrently
from labstrata.functions.hashing import fingerprint
from labstrata.hospital import EXAMS, PATIENT_ATTRIBUTES, PATIENT_ID
from labstrata.lake.config import LakeConfig
from labstrata.operators.joins import EntityLookup, join_skewed
from labstrata.operators.ranking import with_cumulative_weights
from labstrata.operators.shapes import union_by_name
from labstrata.operators.winners import max_per_key, drop_existing_keys
from labstrata.sources.changes import complete_pending_commits
from labstrata.sources.scratch import materialize
from labstrata.sources.storage import Storage
from labstrata.sources.stored import StoredTable
from labstrata.sources.tables import append_table, table_exists, read_table
from labstrata.specs import LOAD_DATE

FACT_TABLE_PATH = "star/exam/facts"

# For key assignment, a batch's new members are split into 4,096 buckets by their leading hash bits.
SLICE_BITS = 12


@dataclass(frozen=True)
class Dimension:
    """A dimension with one row and surrogate key per natural key (`identity`), using null-safe equality."""

    name: str
    identity: tuple[str, ...]

    @property
    def key(self) -> str:
        """The name of the surrogate key column that facts reference."""
        return f"{self.name}_key"

    def folder(self, lake: LakeConfig) -> str:
        """Return the dimension's folder. Separate folders let dimensions be updated concurrently."""
        return lake.service_table(f"star/{self.name}")

    def table(self, lake: LakeConfig) -> StoredTable:
        """Return the dimension table."""
        return StoredTable(f"{self.folder(lake)}/dimension")


PATIENT_DIM = Dimension("patient", (PATIENT_ID,))
ORIGIN_DIM = Dimension("origin", ("de_origem",))
TEST_DIM = Dimension("test", ("de_exame", "de_analito", "de_unidade"))
DIMENSIONS = (PATIENT_DIM, ORIGIN_DIM, TEST_DIM)


def load_star(
    exams: DataFrame, patients: DataFrame, lake: LakeConfig, batch: str
) -> None:
    """Load a batch of valid exams and patients. Exams are appended only once per `batch` name.

    Dimensions are loaded first to preserve referential integrity. A late-arriving patient, known only
    from exams, gets a key immediately and attributes when they arrive. The latest patient row is kept.
    """
    spark = exams.sparkSession

    def append_new_members(dimension: Dimension) -> None:
        dimension.table(lake).append_new(
            _build_new_dimension_rows(exams, dimension, lake), dimension.identity
        )

    def keep_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        key = F.max(PATIENT_DIM.key).alias(PATIENT_DIM.key)
        return max_per_key(
            union_by_name([existing, updates]),
            [PATIENT_ID],
            [LOAD_DATE, *PATIENT_ATTRIBUTES],
            key,
        )

    def upsert_patients() -> None:
        updates = union_by_name(
            [
                _build_new_dimension_rows(
                    union_by_name([exams, patients]), PATIENT_DIM, lake
                ),
                patients,
            ]
        )
        PATIENT_DIM.table(lake).merge(updates, keep_latest, key=[PATIENT_ID])

    run_concurrently(
        spark,
        [
            upsert_patients,
            partial(append_new_members, ORIGIN_DIM),
            partial(append_new_members, TEST_DIM),
        ],
    )
    facts = exams.select(*EXAMS.columns, LOAD_DATE)
    for dimension in reversed(DIMENSIONS):
        hash_columns = fingerprint(*dimension.identity)
        key_lookup = (
            dimension.table(lake)
            .read(spark)
            .withColumns(hash_columns)
            .select(*hash_columns, dimension.key)
        )
        facts = facts.withColumns(hash_columns).drop(*dimension.identity)
        facts = (
            EntityLookup(key_lookup, list(hash_columns), packed=True)
            .join(facts)
            .drop(*hash_columns)
        )
    append_table(facts, lake.service_table(FACT_TABLE_PATH), batch)


def read_star(spark: SparkSession, lake: LakeConfig) -> DataFrame:
    """Return the fact table joined to its three dimensions.

    Patients are the first to exceed the broadcast threshold, so they are joined while the facts are still narrow.
    """
    df = read_table(spark, lake.service_table(FACT_TABLE_PATH))
    fact_columns, dimension_columns = df.columns, []
    for dimension in DIMENSIONS:
        members = dimension.table(lake).read(spark).drop(LOAD_DATE)
        df = join_skewed(df, members, [dimension.key])
        dimension_columns = [*members.drop(dimension.key).columns, *dimension_columns]
    return df.select(*fact_columns, *dimension_columns)


def _build_new_dimension_rows(
    rows: DataFrame, dimension: Dimension, lake: LakeConfig
) -> DataFrame:
    """Return the members missing from the dimension, with surrogate keys continuing from its maximum key."""
    spark = rows.sparkSession
    table = dimension.table(lake)
    complete_pending_commits(Storage(spark), dimension.folder(lake))
    members = rows.select(*dimension.identity).distinct()
    max_key = 0
    if table_exists(spark, table.path):
        members = drop_existing_keys(members, table.read(spark), dimension.identity)
        max_key = table.read(spark).agg(F.max(dimension.key)).first()[0] or 0
    bucket = shiftright(xxhash64(*dimension.identity), 64 - SLICE_BITS)
    numbered = with_cumulative_weights(
        members, [], list(map(col, dimension.identity)), bucket, lit(1)
    )
    return materialize(
        numbered.select(
            *dimension.identity, (col("position") + max_key).alias(dimension.key)
        )
    )

"""Upsert successive loads into the current patients and current results tables.

Both merges keep the maximum under a fixed ordering, so they are idempotent and the result does not
depend on how the loads are batched or on the order of the batches.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, pmod, trunc, xxhash64

from labstrata.functions.dates import parse_day
from labstrata.hospital import EXAMS, PATIENT_ATTRIBUTES, PATIENT_ID, PATIENTS
from labstrata.lake.config import LakeConfig
from labstrata.operators.screening import KeyFilter
from labstrata.operators.winners import max_per_key, keep_latest_versions
from labstrata.sources.scratch import materialize
from labstrata.sources.stored import StoredTable
from labstrata.specs import LOAD_DATE

# Natural key of a measurement. A row from a later load supersedes earlier rows with the same key.
RESULT_KEY = (PATIENT_ID, "dt_coleta", "de_origem", "de_exame", "de_analito")

FIRST_SHARD = date(2000, 1, 1)
LAST_SHARD = date(2100, 1, 1)
PATIENT_SHARDS = 5


def current_patients_table(lake: LakeConfig) -> StoredTable:
    """Return the table maintained by `merge_patients`."""
    return StoredTable(
        lake.curated_table(PATIENTS.name, "current"), shard=patient_shard
    )


def current_results_table(lake: LakeConfig) -> StoredTable:
    """Return the table maintained by `merge_results`."""
    return StoredTable(
        lake.curated_table(EXAMS.name, "current"), shard=collection_month
    )


def patient_shard() -> Column:
    """Return a patient's hash shard. Even a small table spans several files, so small updates rewrite few."""
    return pmod(xxhash64(PATIENT_ID), PATIENT_SHARDS)


def collection_month() -> Column:
    """Return an exam's shard. Corrections keep their collection date, so a load touches only recent months.

    Exams with a missing or out-of-range date are clamped to the first or last shard.
    """
    month = trunc(parse_day(col("dt_coleta")), "month")
    return least(greatest(month, lit(FIRST_SHARD)), lit(LAST_SHARD))


def merge_patients(patients: DataFrame, lake: LakeConfig) -> None:
    """Upsert valid patient rows, keeping the whole row from the latest load of each id.

    Ties within a load are broken by taking the row with the greatest attribute values.
    """

    def keep_latest(existing: DataFrame, batch: DataFrame) -> DataFrame:
        latest = max_per_key(
            existing.unionByName(batch), [PATIENT_ID], [LOAD_DATE, *PATIENT_ATTRIBUTES]
        )
        return latest.select(*batch.columns)

    current_patients_table(lake).merge(
        patients.select(*PATIENTS.columns, LOAD_DATE), keep_latest, key=[PATIENT_ID]
    )


def merge_results(exams: DataFrame, lake: LakeConfig) -> None:
    """Upsert valid exams, keeping the distinct rows from the latest load of each measurement.

    All distinct rows of a load are kept, since a patient may be measured twice a day. Most keys
    occur only once, so only rows with duplicate keys are compared.
    """

    def keep_latest(existing: DataFrame, batch: DataFrame) -> DataFrame:
        combined = existing.unionByName(batch)
        duplicates, unique = KeyFilter.of_repeats(combined, RESULT_KEY).split(combined)
        return unique.unionByName(
            keep_latest_versions(
                materialize(duplicates), RESULT_KEY, LOAD_DATE
            ).distinct()
        )

    current_results_table(lake).merge(
        exams.select(*EXAMS.columns, LOAD_DATE), keep_latest
    )

"""Patient history across loads: SCD Type 2 versions and as-of joins."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead, row_number, struct

from labstrata.hospital import PATIENT_ATTRIBUTES, PATIENT_ID
from labstrata.operators.joins import join_skewed
from labstrata.operators.winners import max_per_key
from labstrata.sources.scratch import materialize
from labstrata.specs import LOAD_DATE


def build_patient_versions(patients: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of valid patients, with one row per period of unchanged attributes.

    `valid_to` is the next version's `valid_from`, and null for the current version.
    """
    attributes = struct(*PATIENT_ATTRIBUTES)
    has_changed = ~attributes.eqNullSafe(lag(attributes).over(_patient_load_window()))
    return (
        _deduplicate_per_load(patients)
        .withColumn("changed", has_changed)
        .filter("changed")
        .select(
            PATIENT_ID,
            row_number().over(_patient_load_window()).alias("version_no"),
            *PATIENT_ATTRIBUTES,
            col(LOAD_DATE).alias("valid_from"),
            lead(LOAD_DATE).over(_patient_load_window()).alias("valid_to"),
        )
    )


def with_patient_as_of(exams: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the patient's sex and location as of each exam's load date, returning one row per exam.

    Patient loads are converted to non-overlapping intervals, so exams need no ranking or window.
    """
    intervals = _deduplicate_per_load(patients).select(
        PATIENT_ID,
        col(LOAD_DATE).alias("patient_load"),
        lead(LOAD_DATE).over(_patient_load_window()).alias("next_load"),
        "ic_sexo",
        "cd_pais",
        "cd_uf",
    )
    exam_load = col(LOAD_DATE)
    next_load = col("next_load")
    in_interval = (col("patient_load") <= exam_load) & (
        next_load.isNull() | (exam_load < next_load)
    )
    return join_skewed(
        exams, materialize(intervals), [PATIENT_ID], "left", in_interval
    ).drop("next_load")


def _deduplicate_per_load(patients: DataFrame) -> DataFrame:
    """Keep one row per patient and load date, which bounds the size of per-patient windows."""
    return max_per_key(patients, [PATIENT_ID, LOAD_DATE], PATIENT_ATTRIBUTES)


def _patient_load_window() -> WindowSpec:
    return Window.partitionBy(PATIENT_ID).orderBy(LOAD_DATE)

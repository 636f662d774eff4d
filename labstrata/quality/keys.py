"""Join key audits: rows dropped or duplicated by the join of exams and patients.

All functions take the raw tables. Each side is aggregated by patient id before joining, so the
row-level join is never computed and a skewed placeholder id costs no more than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    when,
)

from labstrata.functions.text import empty_to_null, is_filled, normalize_for_matching
from labstrata.hospital import EXAMS, PATIENT_ID, PATIENTS, STATE_EXTRACT
from labstrata.operators.curation import is_valid
from labstrata.specs import LOAD_DATE


def layer_reconciliation(patients: DataFrame, exams: DataFrame) -> DataFrame:
    """Reconcile each load's exam row counts across the raw, curated and service layers."""
    in_extract = col(STATE_EXTRACT.column) == STATE_EXTRACT.value
    patient_counts = (
        patients.filter(is_valid(patients, PATIENTS))
        .groupBy(PATIENT_ID)
        .agg(
            count("*").alias("partners"), count_if(in_extract).alias("extract_partners")
        )
    )
    id_if_valid = when(is_valid(exams, EXAMS), col(PATIENT_ID)).alias(PATIENT_ID)
    is_valid_exam = col(PATIENT_ID).isNotNull()
    is_matched = col("partners") > 0

    def weighted_count(weight: Column) -> Column:
        return F.sum(col("count") * weight.cast("bigint"))

    return (
        exams.groupBy(LOAD_DATE, id_if_valid)
        .count()
        .join(patient_counts, PATIENT_ID, "left")
        .fillna(0)
        .groupBy(LOAD_DATE)
        .agg(
            F.sum("count").alias("raw_rows"),
            weighted_count(is_valid_exam).alias("hot_rows"),
            weighted_count(~is_valid_exam).alias("failed_rows"),
            weighted_count(is_matched).alias("matched_rows"),
            weighted_count(is_valid_exam & ~is_matched).alias("unmatched_rows"),
            weighted_count(col("partners")).alias("service_rows"),
            weighted_count(col("extract_partners")).alias("extract_rows"),
        )
    )


def orphan_exams(patients: DataFrame, exams: DataFrame) -> DataFrame:
    """Return the patient ids in valid exams that match no valid patient, with the most likely reason."""
    is_valid_patient = is_valid(patients, PATIENTS)
    patient_status = patients.groupBy(PATIENT_ID).agg(
        bool_or(is_valid_patient).alias("accepted")
    )
    normalized_ids = (
        patients.filter(is_valid_patient)
        .select(normalize_for_matching(col(PATIENT_ID)).alias("spelling"))
        .distinct()
    )
    reason = (
        when(col("accepted").isNotNull(), "patient_rejected")
        .when(col("spelling").isNotNull(), "id_spelling")
        .otherwise("patient_unknown")
    )
    return (
        _valid_exams_per_id(exams)
        .join(patient_status, PATIENT_ID, "left")
        .filter(~col("accepted").eqNullSafe(True))
        .join(
            normalized_ids,
            normalize_for_matching(col(PATIENT_ID)) == col("spelling"),
            "left",
        )
        .select(
            PATIENT_ID, reason.alias("reason"), "exam_rows", "first_load", "last_load"
        )
    )


def patients_without_exams(patients: DataFrame, exams: DataFrame) -> DataFrame:
    """Return the ids of valid patients with no valid exams, and their count of failed exam rows."""
    exam_status = exams.groupBy(PATIENT_ID).agg(
        bool_or(is_valid(exams, EXAMS)).alias("accepted"),
        count("*").alias("failed_exam_rows"),
    )
    return (
        patients.filter(is_valid(patients, PATIENTS))
        .groupBy(PATIENT_ID)
        .agg(count("*").alias("patient_rows"), F.min(LOAD_DATE).alias("first_load"))
        .join(exam_status, PATIENT_ID, "left")
        .filter(~col("accepted").eqNullSafe(True))
        .drop("accepted")
        .fillna(0)
    )


def key_fanout(patients: DataFrame, exams: DataFrame) -> DataFrame:
    """Return ids with multiple valid patient rows, and the extra service rows caused by join fan-out."""
    duplicate_ids = (
        patients.filter(is_valid(patients, PATIENTS))
        .groupBy(*PATIENTS.columns)
        .count()
        .groupBy(PATIENT_ID)
        .agg(
            F.sum("count").alias("patient_rows"),
            count("*").alias("versions"),
            count_distinct(empty_to_null(col("cd_uf"))).alias("states"),
        )
        .filter(col("patient_rows") > 1)
    )
    return (
        duplicate_ids.join(
            _valid_exams_per_id(exams).select(PATIENT_ID, "exam_rows"),
            PATIENT_ID,
            "left",
        )
        .fillna(0)
        .withColumn("surplus_rows", col("exam_rows") * (col("patient_rows") - 1))
    )


def rejected_recovery(patients: DataFrame) -> DataFrame:
    """Report whether and when a valid row arrived for each patient id with a rejected row."""
    is_valid_patient = is_valid(patients, PATIENTS)
    load_date = col(LOAD_DATE)
    recovery_days = datediff("first_valid", "first_rejected")
    status = (
        when(recovery_days.isNull(), "open")
        .when(recovery_days > 0, "recovered")
        .otherwise("already_valid")
    )
    return (
        patients.filter(is_filled(col(PATIENT_ID)))
        .groupBy(PATIENT_ID)
        .agg(
            count_if(~is_valid_patient).alias("rejected_rows"),
            F.min(when(~is_valid_patient, load_date)).alias("first_rejected"),
            F.min(when(is_valid_patient, load_date)).alias("first_valid"),
        )
        .filter(col("rejected_rows") > 0)
        .withColumns(
            {
                "status": status,
                "days_to_recover": when(recovery_days > 0, recovery_days),
            }
        )
    )


def _valid_exams_per_id(exams: DataFrame) -> DataFrame:
    return (
        exams.filter(is_valid(exams, EXAMS))
        .groupBy(PATIENT_ID)
        .agg(
            count("*").alias("exam_rows"),
            F.min(LOAD_DATE).alias("first_load"),
            F.max(LOAD_DATE).alias("last_load"),
        )
    )

"""Case-control matching of patients who tested positive with similar patients who never did."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from labstrata.clinical.observations import (
    COLLECTION_DATE,
    filter_dated_exams,
    filter_conclusive_virus_tests,
)
from labstrata.functions.text import extract_first_group, is_filled
from labstrata.hospital import PATIENT_ATTRIBUTES, PATIENT_ID, SEXES
from labstrata.operators.joins import join_group_aggregates
from labstrata.operators.ranking import with_cumulative_weights
from labstrata.operators.winners import max_per_key
from labstrata.sources.scratch import materialize
from labstrata.specs import LOAD_DATE

STRATUM_COLUMNS = ("ic_sexo", "birth_decade", "cd_pais", "cd_uf")

# The leading bits of the patient ID hash split each stratum and day into 16 buckets.
SLICE_BITS = 4


def match_cases(
    exams: DataFrame, patients: DataFrame, max_days_apart: int = 14
) -> DataFrame:
    """Return every case with a control from the same stratum within `max_days_apart`, if available.

    The index date is the first positive test for a case and the first test for a control.
    Greedily assigning each case the earliest eligible control maximizes the number of pairs. The
    allocation is computed on daily patient counts, and patients are then joined by position.
    """
    epoch_day = unix_date("day")
    patient_hash = xxhash64(PATIENT_ID)
    bucket = shiftleft(epoch_day, SLICE_BITS) + shiftright(
        patient_hash, 64 - SLICE_BITS
    )
    eligible_patients = materialize(_get_eligible_patients(exams, patients))
    ranked = materialize(
        with_cumulative_weights(
            eligible_patients,
            [*STRATUM_COLUMNS, "is_case"],
            [col(PATIENT_ID)],
            bucket,
            lit(1),
        )
    )
    control_position = col("position") + col("shift")
    cases = join_group_aggregates(
        ranked.filter("is_case"),
        _allocate_controls(eligible_patients, max_days_apart),
        [*STRATUM_COLUMNS, "day"],
    ).select(
        col(PATIENT_ID).alias("case_id"),
        *STRATUM_COLUMNS,
        col("day").alias("case_day"),
        # Give unmatched cases distinct negative positions, which match no control and avoid join skew.
        when(control_position <= col("last"), control_position)
        .otherwise(-col("position"))
        .alias("position"),
    )
    controls = ranked.filter(~col("is_case")).select(
        *STRATUM_COLUMNS,
        "position",
        col(PATIENT_ID).alias("control_id"),
        col("day").alias("control_day"),
    )
    return join_group_aggregates(
        cases, controls, [*STRATUM_COLUMNS, "position"], "left"
    ).drop("position")


def _get_eligible_patients(exams: DataFrame, patients: DataFrame) -> DataFrame:
    onset = F.min(when(col("positive"), col(COLLECTION_DATE)))
    tests_by_patient = filter_dated_exams(filter_conclusive_virus_tests(exams)).groupBy(
        PATIENT_ID
    )
    birth_decade = (
        extract_first_group(col("aa_nascimento"), "([0-9]{3})[0-9]").cast("int") * 10
    )
    return (
        max_per_key(patients, [PATIENT_ID], [LOAD_DATE, *PATIENT_ATTRIBUTES])
        .withColumn("birth_decade", birth_decade)
        .filter(
            col("ic_sexo").isin(*SEXES)
            & col("birth_decade").isNotNull()
            & is_filled(col("cd_uf"))
        )
        .select(PATIENT_ID, *STRATUM_COLUMNS)
        .join(
            tests_by_patient.agg(
                onset.isNotNull().alias("is_case"),
                coalesce(onset, F.min(COLLECTION_DATE)).alias("day"),
            ),
            PATIENT_ID,
        )
    )


def _allocate_controls(eligible_patients: DataFrame, max_days_apart: int) -> DataFrame:
    """Compute the case-to-control position `shift` and `last` assigned position per stratum and day.

    After aggregation, a stratum has at most one row per calendar day, so it fits in a single task.
    """
    day_window = Window.partitionBy(*STRATUM_COLUMNS).orderBy(unix_date("day"))

    def count_controls_up_to(offset: int) -> Column:
        return zeroifnull(
            F.sum("controls").over(
                day_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    def append_allocation(acc: Column, day_counts: Column) -> Column:
        last_unavailable = greatest(
            try_element_at(acc, lit(-1))["last"], day_counts["too_early"]
        )
        last_assigned = least(
            last_unavailable + day_counts["cases"], day_counts["within_reach"]
        )
        shift = last_unavailable - day_counts["cases_before"]
        return array_append(
            acc,
            struct(
                day_counts["day"].alias("day"),
                shift.alias("shift"),
                last_assigned.alias("last"),
            ),
        )

    empty_allocations = array().cast(
        "array<struct<day: date, shift: long, last: long>>"
    )
    sorted_day_counts = sort_array(
        collect_list(
            struct("day", "cases", "cases_before", "too_early", "within_reach")
        )
    )
    return (
        eligible_patients.groupBy(*STRATUM_COLUMNS, "day")
        .agg(
            count_if("is_case").alias("cases"),
            count_if(~col("is_case")).alias("controls"),
        )
        .withColumns(
            {
                "cases_before": F.sum("cases").over(day_window) - col("cases"),
                "too_early": count_controls_up_to(-max_days_apart - 1),
                "within_reach": count_controls_up_to(max_days_apart),
            }
        )
        .filter(col("cases") > 0)
        .groupBy(*STRATUM_COLUMNS)
        .agg(
            aggregate(sorted_day_counts, empty_allocations, append_allocation).alias(
                "allotments"
            )
        )
        .select(*STRATUM_COLUMNS, inline("allotments"))
    )
